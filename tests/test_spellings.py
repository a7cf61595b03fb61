from sirenlake.operators.spellings import spelling_repairs
from tests.support import table


def test_suggests_only_unambiguous_closest_match(spark):
    canonical_names = ["Br\u00e9ton", "Marton", "Merton"]
    # Synthetic misspellings, mapped to (suggestion, edit distance).
    expected = {
        " BRE\u0301TON\t": ("Br\u00e9ton", 0),
        "Brton": ("Br\u00e9ton", 1),
        "Martons": ("Marton", 1),
        "merton": ("Merton", 0),
        "Morton": (None, None),
        "Matron": (None, None),
        "": (None, None),
        "Marton " * 50_000: (None, None),
    }
    observed_df = table(
        spark,
        "towns",
        [{"town": town} for town in [*expected, *canonical_names, None] * 2],
    )
    towns_df = table(spark, "towns", [{"town": town} for town in canonical_names])

    repairs = spelling_repairs(observed_df, towns_df, "town").collect()

    assert {row.spelling: (row.suggestion, row.edits) for row in repairs} == expected
    assert {row.rows for row in repairs} == {2}
