from weirwatch.operators.cleaning import clean_features, clean_table
from weirwatch.runtime import create_small_dataframe, stage

# Synthetic test data: unusual numeric formats, plus missing and non-numeric values.
CELLS = [
    "1",
    " 2.5 ",
    "\t-3e2\n",
    "-0",
    "1e400",
    "1e300",
    "0x1p3",
    "7d",
    "+.5",
    "Infinity",
    " -inf",
    "INF",
    "NaN",
]
CELLS += ["nan", "", " ", "n/a", "1,5", None]


def test_clean_features_uses_single_cast_and_matches_per_column_cleaning(spark, capsys):
    column_names = [f"m{i}" for i in range(8)]
    rows = [
        [cell if i == n % 8 else str(i) for i in range(8)]
        for n, cell in enumerate(CELLS)
    ] + [[None] * 8]
    raw_df = stage(
        create_small_dataframe(
            spark, rows, ", ".join(f"{name} string" for name in column_names)
        )
    )
    features = clean_features(raw_df, column_names).select("features")
    assert sorted(row[0] for row in features.collect()) == sorted(
        map(list, clean_table(raw_df, label=None).collect())
    )
    clean_features(raw_df, column_names).explain()
    assert capsys.readouterr().out.count("try_cast(") == 1


def test_clean_features_handles_mixed_column_types(spark):
    raw_df = create_small_dataframe(
        spark, [("x", 2, float("inf"), True)], "a string, b int, c double, d boolean"
    )
    assert clean_features(raw_df, list("abcd"), "a.b").first()["a.b"] == [0, 2, 1e10, 1]
