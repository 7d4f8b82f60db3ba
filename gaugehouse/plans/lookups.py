"""Manually maintained lookup tables for English names and compass directions."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame

from gaugehouse.runtime import run_concurrently
from gaugehouse.schemas import LOOKUP_SCHEMAS
from gaugehouse.sources.dataset import read_input
from gaugehouse.sources.landing import read_csv
from gaugehouse.sources.warehouse import Warehouse


def load_seeds(
    warehouse: Warehouse, seed_dir: str, names: Iterable[str] = LOOKUP_SCHEMAS
) -> None:
    """Overwrite each lookup table with its ``<name>.csv`` file in ``seed_dir``."""

    def load_seed(name: str) -> None:
        df = read_csv(warehouse.spark, f"{seed_dir}/{name}.csv", LOOKUP_SCHEMAS[name])
        warehouse.table(f"lookup.{name}").overwrite(df)

    run_concurrently(warehouse.spark, *(partial(load_seed, name) for name in names))


def read_lookup(warehouse: Warehouse, data_dir: str, name: str) -> DataFrame:
    """Read a seeded lookup table from the warehouse, falling back to the input tables."""
    table = warehouse.table(f"lookup.{name}")
    return (
        table.read() if table.exists() else read_input(warehouse.spark, data_dir, name)
    )
