"""Reports over the clean product table."""

from __future__ import annotations

from pantry.plans import cleaning, reports


def test_clean_values_are_counted_over_clean_products(spark, odd_dir):
    clean = cleaning.clean_products(spark, odd_dir).toPandas()
    got = {(r["column"], r["value"]): r["count"] for r in reports.profile_clean_values(spark, odd_dir).collect()}
    want = {}
    for name in (*reports.CLEAN_TEXTS, *reports.CLEAN_NUMBERS):
        values = clean[name].dropna()
        if name in reports.CLEAN_NUMBERS:
            values = (values.clip(0, 100) if name == "ecoscore_score" else values).map(lambda x: f"{x:.15f}".rstrip("0").rstrip(".") if x % 1 else str(int(x)))
        want |= {(name, v): n for v, n in values[values != "empty"].value_counts().items()}
    assert got == want
