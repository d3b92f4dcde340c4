import random

import pytest

from tests.rows import make_df, collect_sorted
from tillhouse.operators.substrings import with_min_substring_match


@pytest.mark.usefixtures("at_either_size")
def test_min_substring_match_equals_brute_force(spark):
    rng = random.Random(6)

    def generate_text(max_length: int) -> str:
        return "".join(rng.choices("01%_😀", k=rng.randrange(max_length + 1)))

    candidates = [(rng.choice("ab"), generate_text(7), i) for i in range(80)]
    fragments = sorted({(rng.choice("abc"), generate_text(5)) for _ in range(200)})

    result_df = with_min_substring_match(
        make_df(spark, fragments, "scope string, fragment string"),
        make_df(spark, candidates, "scope string, text string, id int"),
    )

    assert collect_sorted(result_df) == [
        (
            scope,
            fragment,
            min(
                (
                    i
                    for text_scope, text, i in candidates
                    if text_scope == scope and fragment in text
                ),
                default=None,
            ),
        )
        for scope, fragment in fragments
    ]
