"""The command line: refresh, history and rollback against one warehouse folder."""

from __future__ import annotations

import os

from tierline.__main__ import main
from tierline.plans.silver import SILVER_TABLE
from tierline.sources.snapshots import VersionedTable
from tierline.sources.tables import Warehouse


def test_refresh_history_rollback(spark, sf0001, scratch, capsys):
    warehouse = os.path.join(scratch, "wh")
    main(["refresh", "--raw-dir", sf0001, "--warehouse", warehouse])
    main(["refresh", "--raw-dir", sf0001, "--warehouse", warehouse])
    out = capsys.readouterr().out
    assert "silver_orders_enriched" in out and "managers_unique" in out
    main(["history", "--warehouse", warehouse])
    main(["rollback", "--warehouse", warehouse, "--to-version", "0"])
    table = VersionedTable(spark, Warehouse(spark, warehouse).path(SILVER_TABLE))
    assert [e.version for e in table.entries()] == [0, 1, 2]
    assert table.same_data(2, 0)
    assert Warehouse(spark, warehouse).exists("gold_sales_by_category")
