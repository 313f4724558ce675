"""Tables that are reduced from a load's offers hold what a reduction of all its lines gives. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.functions.json import with_document
from quayside.plans import orders, vault
from quayside.session import fresh_area
from tests.compare import rows_match


def test_stored_tables_equal_the_reduction_of_all_lines(spark):
    lines = [("r1", [("p1", "Soup", "Hot"), ("p1", "Later in the list", "Cold")]), ("r2", [("p1", "New soup", None), ("p2", "Tea", "Hot")]),
             ("r1", [("p2", None, "Hot"), (None, "No id", "Odd")]), (None, [("p1", "Newest soup", "Hot")])]
    rows = [(0, n, dt.datetime(2023, 3, 1 + n), n % 2, "order", r, [dict(zip(("id", "name", "category"), item)) for item in items])
            for n, (r, items) in enumerate(lines)]
    sent = spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp_ntz, object_id long, object_type string, restaurant string, "
                                 "products array<struct<id: string, name: string, category: string>>")
    payload = F.from_json(F.to_json(F.struct(F.struct(F.col("restaurant").alias("id")).alias("restaurant"), "products")), orders.ENRICHED_PAYLOAD)
    stage = with_document(sent, "payload", payload)
    stored, direct = vault.load_vault(stage, fresh_area(spark, "vault"), 0), vault.Vault(stage)
    assert vault.OFFERS.reduce(direct.lines).count() == 7
    for name, table in vault.VAULT_TABLES.items():
        if table.grain == "line":
            ok, why = rows_match(stored.table(name).collect(), direct.table(name).collect())
            assert ok, (name, why)
