"""Tests that month-end snapshots are built without collecting each customer's purchase dates into a list."""

import datetime as dt

from holdfast.operators import purchases


def test_labels_include_late_arriving_purchases_without_collecting_dates(spark, capsys):
    def noon_utc(month: int, day: int) -> dt.datetime:
        return dt.datetime(2024, month, day, 12, tzinfo=dt.UTC)

    purchases_df = spark.createDataFrame(
        [
            (1, "A", noon_utc(1, 10), noon_utc(2, 5), 10.0, 4),
            (2, "A", noon_utc(5, 29), noon_utc(7, 1), 20.0, None),
            (2, "A", noon_utc(5, 29), noon_utc(7, 1), 20.0, None),
            (3, "B", noon_utc(12, 20), noon_utc(12, 20), 5.0, 1),
        ],
        "purchase_id long, customer_id string, purchased_at timestamp, received_at timestamp, "
        "purchase_amount double, rating int",
    )
    snapshots_df = purchases.build_monthly_snapshots(
        purchases_df,
        spark.createDataFrame(
            [(1, noon_utc(3, 2))], "purchase_id long, received_at timestamp"
        ),
    )
    assert sorted(map(tuple, snapshots_df.collect())) == [
        (dt.date(2024, 2, 29), "A", 50, 1, 0, 10.0, 4.0, 0),
        (dt.date(2024, 3, 31), "A", 81, 1, 1, 10.0, 4.0, 0),
        (dt.date(2024, 7, 31), "A", 63, 2, 1, 30.0, 4.0, 1),
    ]
    snapshots_df.explain()
    assert "collect_" not in capsys.readouterr().out
