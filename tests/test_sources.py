"""CSV files and JDBC statements."""

from __future__ import annotations

import os
import tempfile

from catalogkit.sources import jdbc


def test_upsert_statements_quote_identifiers():
    pg = jdbc.upsert_statement("laptop", "laptop_staging", "laptop_id", ["laptop_id", "price", 'odd"name'])
    assert pg == ('INSERT INTO "laptop" ("laptop_id", "price", "odd""name") SELECT "laptop_id", "price", '
                  '"odd""name" FROM "laptop_staging" ON CONFLICT ("laptop_id") DO UPDATE SET '
                  '"price" = EXCLUDED."price", "odd""name" = EXCLUDED."odd""name"')
    merge = jdbc.upsert_statement("cpu", "cpu_stage", "cpu_id", ["cpu_id", "cpu_brand"], dialect="merge")
    assert merge.startswith('MERGE INTO "cpu" t USING "cpu_stage" s ON t."cpu_id" = s."cpu_id"')
    assert 'WHEN NOT MATCHED THEN INSERT ("cpu_id", "cpu_brand") VALUES (s."cpu_id", s."cpu_brand")' in merge
