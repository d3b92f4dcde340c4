"""Directory layout of the layers, marts and reports under a single base path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.errors import StaleDatasetError
from tillhouse.jobs.history import SilverTable, read_silver_version
from tillhouse.jobs.marts import MARTS, Mart
from tillhouse.sources import files
from tillhouse.sources.layers import WriteResult, read_layer, overwrite_layer

LAYER_SCHEMAS = {
    "bronze": schemas.BRONZE,
    "silver": schemas.SILVER,
    "gold": schemas.GOLD,
}


@dataclass(frozen=True)
class Lake:
    """One retailer's data lake. Layers can be read only if they are complete and match their declared schema."""

    spark: SparkSession
    base: str

    def path(self, *parts: str) -> str:
        return "/".join([self.base.rstrip("/"), *parts])

    def read(self, layer: str) -> DataFrame:
        return read_layer(self.spark, self.path(layer), LAYER_SCHEMAS[layer])

    def current(self, name: str) -> DataFrame:
        """Read Gold or a mart, raising `StaleDatasetError` if it is not up to date with Silver."""
        self.require_current(name)
        return self.mart(name).read() if name in MARTS else self.read(name)

    def require_current(self, name: str) -> None:
        dataset_path = self.mart(name).folder if name in MARTS else self.path(name)
        files.require_complete(self.spark, dataset_path)
        if read_silver_version(self.spark, dataset_path) != self.history().version():
            hint = (
                "refresh the marts, or run the gold and marts stages"
                if name in MARTS
                else "run the gold stage"
            )
            raise StaleDatasetError(f"{name} is older than silver; {hint}")

    def replace(self, layer: str, df: DataFrame, gathered: bool = False) -> WriteResult:
        return overwrite_layer(
            df,
            self.path(layer),
            LAYER_SCHEMAS[layer],
            gathered,
            ["invoice"] if layer == "silver" else [],
        )

    def history(self) -> SilverTable:
        return SilverTable(self.spark, self.path("silver"))

    def mart(self, name: str) -> Mart:
        return MARTS[name](self.spark, self.path("marts", name))
