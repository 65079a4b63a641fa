"""Items that run across pages and sections. The pages are made up for the tests."""

import random

import pytest

from billfold.operators.pages import item_rows
from billfold.queries.sql import get_statement
from billfold.sources.tables import read_table
from tests.helpers import append_rows, assert_table_equal, run_sql


def generate_random_page(rng, page_no):
    item_line = f"{abs(page_no)} | P | Bolt | 1 | 1 | 2.00 | 2.00"
    serials_line = f"S/N: a{page_no}, b{page_no}"
    lines = rng.choices(
        [item_line, serials_line, "Carried forward", " "],
        weights=[3, 6, 1, 1],
        k=rng.randrange(3),
    )
    return None if rng.random() < 0.1 else "\n".join(lines)


@pytest.mark.parametrize("pages_per_section", [1, 2, 7, 256])
def test_line_items_are_independent_of_section_size(spark, tmp_path, pages_per_section):
    rng = random.Random(pages_per_section)
    lengths = {"long": 600, **{f"short {number}": 6 for number in range(40)}}
    pages = [
        (key, page_no, generate_random_page(rng, page_no))
        for key, length in lengths.items()
        for page_no in range(-2, length)
    ]
    append_rows(tmp_path, "page_texts", rng.sample(pages, len(pages)) + pages[::9])
    items_df = item_rows(read_table(spark, tmp_path, "page_texts"), pages_per_section)
    assert_table_equal(items_df, run_sql(tmp_path, get_statement("kie_line_items")))
