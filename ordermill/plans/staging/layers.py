"""The staging layers, either computed lazily from the feeds or read from a warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import staging
from ordermill.plans.staging import chain
from ordermill.schema import CUSTOMER_TABLE
from ordermill.sources.inputs import read_cities, read_feeds
from ordermill.sources.tables import Warehouse


class FeedLayers:
    """Lazy staging layers, each derived from the previous one and optimised as a single plan."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def cities(self) -> DataFrame:
        return read_cities(self.spark, self.data_dir)

    @cached_property
    def raw(self) -> DataFrame:
        return staging.stack_feeds(read_feeds(self.spark, self.data_dir))

    @cached_property
    def typed(self) -> DataFrame:
        return staging.cast_types(self.raw)

    @cached_property
    def standardised(self) -> DataFrame:
        return staging.standardise(self.typed)

    @cached_property
    def clean(self) -> DataFrame:
        return staging.fill_countries(self.standardised, self.cities)

    @cached_property
    def deduped(self) -> DataFrame:
        return staging.drop_duplicate_orders(self.clean)

    @cached_property
    def published(self) -> DataFrame:
        return staging.select_published_columns(self.deduped)


def _stage_property(stage: chain.Stage) -> property:
    return property(lambda layers: layers.stages.read(stage))


class StoredLayers:
    """Staging layers read from a warehouse. An incomplete layer raises ``StageNotReady``."""

    raw = _stage_property(chain.RAW_UNION)
    typed = _stage_property(chain.TYPED)
    standardised = _stage_property(chain.STANDARDISED)
    clean = _stage_property(chain.CLEAN)
    deduped = _stage_property(chain.DEDUPED)
    published = _stage_property(chain.PUBLISHED)

    def __init__(self, spark: SparkSession, warehouse_dir: str):
        self.stages = chain.StageStore(Warehouse(spark, warehouse_dir))

    @property
    def customers(self) -> DataFrame:
        return self.stages.warehouse.table(CUSTOMER_TABLE).read()
