"""Small hand-made input tables written to a scratch folder, as the jobs read them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from popflow.schemas import INPUT_SCHEMAS, ZONE_SEED, ZONE_STATE_SEED

LOADED = dt.datetime(2026, 5, 1, 12, 0, tzinfo=dt.timezone.utc)


def uid(n: int) -> str:
    """A settlement id in the UUID form the register uses (made up for the tests)."""
    return f"00000000-0000-0000-0000-{n:012d}"


def outline(n: int) -> bytes:
    """Stand-in outline bytes, fixed per number (not a real polygon)."""
    return bytes([1, 6, 0, 0, 0]) + n.to_bytes(4, "little")


def seeds() -> dict[str, list[tuple]]:
    return {
        "zones": list(ZONE_SEED),
        "zone_states": [(z, s) for z, states in ZONE_STATE_SEED for s in states],
    }


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table as ``<folder>/<name>.parquet`` under its declared schema."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, INPUT_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def estimate(gid: int, ward: str | None, source: str, gender: str | None, age: int | None, value: float | None, at=LOADED):
    return (uid(gid), ward, source, gender, age, value, at)


def golden_tables() -> dict[str, list[tuple]]:
    """The hand-worked case: every roll-up figure is known in advance.

    Settlement 6 has no master row, ward W5 has no register row, ward W3 lies
    in two zones, ward W9's state is in no zone and settlement 8 has no ward.
    """
    est = [
        estimate(1, "W1", "A", "M", 0, 3.0),
        estimate(1, "W1", "A", "M", 4, 10.5),
        estimate(1, "W1", "A", "M", 9, 7.5),
        estimate(1, "W1", "A", "M", 79, 2.0),
        estimate(1, "W1", "A", "F", 4, 11.7),
        estimate(1, "W1", "A", "MF", 4, 22.0),
        estimate(1, "W1", "A", None, 4, 5.0),
        estimate(1, "W1", "B", "M", 4, 9.0),
        estimate(2, "W2", "A", "M", 100, 4.0),
        estimate(2, "W2", "A", "F", 4, None),
        estimate(3, "W3", "A", "M", 9, 6.0),
        estimate(4, "W4", "A", "F", 9, 20.0),
        estimate(5, "W5", "A", "M", 4, 30.0),
        estimate(6, "W1", "A", "M", 4, 40.0),
        estimate(7, "W9", "A", "M", 4, 50.0),
        estimate(8, None, "A", "M", 4, 60.0),
    ]
    master_ward = {1: "W1", 2: "W2", 3: "W3", 4: "W4", 5: "W5", 7: "W9", 8: "W1"}
    areas = [(uid(g), f"Settlement {g}", w, "Hamlet", outline(g)) for g, w in master_ward.items()]
    return {
        "pop_estimates": est,
        "settlement_areas": areas,
        "wards": [
            ("W1", "Ward 1", "L1", outline(101)),
            ("W2", "Ward 2", "L1", outline(102)),
            ("W3", "Ward 3", "L2", outline(103)),
            ("W4", "Ward 4", "L3", outline(104)),
            ("W9", "Ward 9", "L9", outline(109)),
        ],
        "local_government_areas": [
            ("L1", "LGA 1", "AD", outline(201)),
            ("L2", "LGA 2", "AD", outline(202)),
            ("L3", "LGA 3", "KN", outline(203)),
            ("L9", "LGA 9", "ZZ", outline(209)),
        ],
        "states": [("AD", "State AD", outline(301)), ("KN", "State KN", outline(302)), ("ZZ", "State ZZ", outline(303))],
        "boundaries": [
            ("W1", "AD"),
            ("W1", "AD"),
            ("W2", "AD"),
            ("W3", "AD"),
            ("W3", "KN"),
            ("W4", "KN"),
            ("W5", "AD"),
            ("W9", "ZZ"),
        ],
        **seeds(),
    }
