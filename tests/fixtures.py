"""Small hand-made stock and cost tables with one brand per report rule.

The rows are made up for the tests; expected values were worked out by hand.
"""

from decimal import Decimal

from pyspark.sql import types as T

from stockledger.sources import Source

STOCK_SCHEMA = T.StructType(
    [
        T.StructField("brand", T.StringType()),
        T.StructField("sku", T.StringType()),
        T.StructField("reporting_date", T.StringType()),
        T.StructField("quantity", T.DecimalType(12, 2)),
    ]
)
COST_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("month_start_date", T.StringType()),
        T.StructField("cost", T.DecimalType(12, 2)),
    ]
)

# (source, brand, sku, reporting_date, quantity)
STOCK_ROWS = [
    (1, "plain", "A1", "2023-07-31", 10),
    (1, "plain", "A1", "2024-07-29", 12),
    (1, "plain", None, "2024-07-29", 3),
    (1, "plain", "A1", None, 4),
    (1, "edges", "B1", "2023-07-30", 99),
    (1, "edges", "B1", "2023-08-06", 10),
    (1, "edges", "B1", "2023-08-07", 98),
    (1, "edges", "B1", "2024-07-28", 99),
    (1, "edges", "B1", "2024-08-04 23:59:59", 5),
    (1, "edges", "B1", "2024-08-05", 98),
    (1, "dupes", "C1", "2023-08-01", 5),
    (1, "dupes", "C1", "2024-08-01", 5),
    (1, "dupes", "C1", "2024-08-02", 5),
    (2, "dupes", "C1", "2024-08-01", 5),
    (1, "dupes", "C1", "2024-08-03", 7),
    (1, "fanout", "D1", "2023-08-01", 10),
    (1, "fanout", "D1", "2024-08-01", 10),
    (2, "scoped", "A1", "2023-07-31", 1),
    (2, "scoped", "A1", "2024-07-29", 1),
    (2, "new", "E1", "2024-08-01", 4),
    (2, "gone", "G1", "2023-08-01", 50),
    (2, "zero", "H1", "2023-08-01", 0),
    (2, "zero", "H1", "2024-08-01", 6),
    (2, "nocost", "J1", "2024-08-01", 9),
    (2, "nullqty", "K1", "2023-08-01", 10),
    (2, "nullqty", "K1", "2024-08-01", None),
    (2, None, "L1", "2023-08-01", 7),
    (2, None, "L1", "2024-08-01", 1),
    (1, "newyear", "N1", "2024-01-02", 5),
    (1, "newyear", "N1", "2024-12-31", 5),
    (1, "newyear", "N1", "2025-01-02", 5),
]

# (source, sku, month_start_date, cost)
COST_ROWS = [
    (1, "A1", "2023-07-01", "10"),
    (1, "A1", "2024-07-01", "12.5"),
    (1, None, "2024-07-01", "9"),
    (1, "B1", "2023-07-01", "1"),
    (1, "B1", "2023-08-01", "2"),
    (1, "B1", "2024-07-01", "1"),
    (1, "B1", "2024-08-15", "3"),
    (1, "C1", "2023-08-01", "2"),
    (1, "C1", "2024-08-01", "2"),
    (2, "C1", "2024-08-01", "2"),
    (1, "D1", "2023-08-01", "2"),
    (1, "D1", "2024-08-01", "2"),
    (1, "D1", "2024-08-10", "2"),
    (1, "D1", "2024-08-20", "3"),
    (2, "A1", "2023-07-01", "100"),
    (2, "A1", "2024-07-01", "80"),
    (2, "E1", "2024-08-01", "10"),
    (2, "G1", "2023-08-01", "10"),
    (2, "H1", "2023-08-01", "5"),
    (2, "H1", "2024-08-01", "5"),
    (2, "J1", "2024-07-01", "4"),
    (2, "K1", "2023-08-01", "5"),
    (2, "K1", "2024-08-01", "5"),
    (2, "L1", "2023-08-01", "1"),
    (2, "L1", "2024-08-01", "1"),
    (1, "N1", "2024-01-01", "2"),
    (1, "N1", "2024-12-01", "2"),
    (1, "N1", "2025-01-01", "2"),
    (1, "Z9", "2024-08-01", "6"),
]


def _dec(v):
    return None if v is None else Decimal(str(v))


def fixture_sources(spark) -> list[Source]:
    out = []
    for sid in (1, 2):
        stock = spark.createDataFrame(
            [(b, s, d, _dec(q)) for (src, b, s, d, q) in STOCK_ROWS if src == sid], STOCK_SCHEMA
        )
        cost = spark.createDataFrame(
            [(s, m, _dec(c)) for (src, s, m, c) in COST_ROWS if src == sid], COST_SCHEMA
        )
        out.append(Source(sid, stock, cost))
    return out
