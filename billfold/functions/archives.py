"""A bytes-to-bytes converter for compressed attachments."""

import gzip
import io
import zipfile

from billfold.functions.files import GZIP_SIGNATURE
from billfold.functions.python import MAX_VALUE_BYTES


def unpack_archive(content: bytes) -> bytes:
    """Decompress a gzip file or the first member of a zip file. Raises if the archive is corrupt."""
    if content.startswith(GZIP_SIGNATURE):
        member = gzip.GzipFile(fileobj=io.BytesIO(content))
    else:
        archive = zipfile.ZipFile(io.BytesIO(content))
        member = archive.open(archive.infolist()[0])
    decompressed = bytearray()
    with member:
        while chunk := member.read(1 << 20):
            decompressed += chunk
            if len(decompressed) > MAX_VALUE_BYTES:
                raise OverflowError(
                    "the archive unpacks to more than Spark can hold in one value"
                )
    return bytes(decompressed)
