"""Models trained on labels and past service responses, as alternatives to hard-coded rules and paid services."""
