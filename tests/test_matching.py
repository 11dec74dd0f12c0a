"""Name correction against brute-force edit distances."""

from __future__ import annotations
from catalogkit.plans import feed

VOCAB = ["Acer", "Dell", "HP", "LG", "Lenovo", "Razer"]


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def company_rows(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "laptop_ID long, Company string")


def test_typo_rates_of_makers(spark, tmp_path):
    # Made-up rows: Dell twice exactly and once misspelled, HP only misspelled, LG never.
    company_rows(spark, ["Dell", "Dell", "Delk", "HQ", "hP", "HQ", None]).write.parquet(f"{tmp_path}/laptop_feed.parquet")
    spark.createDataFrame([("Dell",), ("HP",), ("LG",)], "Valid_Company string").write.parquet(f"{tmp_path}/maker_names.parquet")
    found = {r.maker: (r.exact_rows, r.corrected_rows, r.typo_share) for r in feed.maker_typo_rates(spark, str(tmp_path)).collect()}
    assert found == {"Dell": (2, 1, 1 / 3), "HP": (0, 3, 1.0), "LG": (0, 0, None)}
