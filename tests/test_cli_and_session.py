"""Command line and session settings."""

from __future__ import annotations

import json
import os

from layerhouse.__main__ import main
from layerhouse.session import configure, shuffle_partitions_for


def test_shuffle_partitions_scale_with_input():
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 1024**4) == 409600


def test_configure_keeps_what_the_user_set(spark):
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes")}
    try:
        applied = configure(spark, input_bytes=10 * 1024**3)
        # The test session sets its shuffle partitions when it is built, so they are kept.
        assert "spark.sql.shuffle.partitions" not in applied
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
        forced = configure(spark, input_bytes=10 * 1024**3, overwrite=True)
        assert forced["spark.sql.shuffle.partitions"] == "40"
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_refresh_from_the_command_line(spark, data_root, scratch_dir, capsys):
    folder = os.path.join(data_root, "sf0.001")
    code = main(["refresh", "--tables", folder, "--warehouse", os.path.join(scratch_dir, "wh"), "--run-ts", "2026-01-01 00:00:00"])
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert code == 0
    summary = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert len(summary) == 12
    assert {s["layer"] for s in summary} == {"bronze", "silver"}
