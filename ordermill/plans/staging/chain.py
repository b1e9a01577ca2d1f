"""The staging pipeline: six persisted stages that can run individually or resume after a failure."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, expr

from ordermill.operators import staging
from ordermill.operators.validation import validate
from ordermill.schema import (
    COUNTRY,
    NUMERIC_COLUMNS,
    ORDER,
    ORDER_TABLE,
    PLATFORM,
    PROMO,
    QUALITY_LOG,
    SOURCE,
)
from ordermill.sources import files
from ordermill.sources.inputs import FEED_TABLES, read_cities, read_feeds
from ordermill.sources.tables import Warehouse


@dataclass(frozen=True)
class Stage:
    """A stage's output table and validation rules. ``faults`` are SQL predicates for invalid rows."""

    name: str
    table: str
    faults: Mapping[str, str]
    keeps_every_row: bool = True
    unique: str | None = None

    def validate(self, df: DataFrame, row_count: int | None = None) -> int:
        checks = {
            description: expr(condition)
            for description, condition in self.faults.items()
        }
        return validate(
            df, self.table, unique=self.unique, row_count=row_count, forbid=checks
        )


_LINEAGE_CHECKS = {"no lineage tag": f"{SOURCE} IS NULL"}
_NOT_FINITE_SQL = " OR ".join(
    f"abs({name}) >= double('inf')" for name in NUMERIC_COLUMNS
)

RAW_UNION = Stage("raw_union", "orders_raw_union", _LINEAGE_CHECKS)
TYPED = Stage("typed", "orders_typed", {"a number that is not finite": _NOT_FINITE_SQL})
STANDARDISED = Stage(
    "standardised",
    "orders_standardised",
    {
        "an unmapped platform": f"{PLATFORM} NOT IN {tuple(staging.PLATFORM_ALIASES)}",
        "an empty promo code": f"{PROMO} = ''",
    },
)
CLEAN = Stage(
    "clean",
    "orders_clean",
    {"an unflagged gap": f"{COUNTRY} IS NULL AND NOT country_was_null"},
)
DEDUPED = Stage("deduped", "orders_deduped", {}, keeps_every_row=False, unique=ORDER)
PUBLISHED = Stage("published", ORDER_TABLE, _LINEAGE_CHECKS)
STAGES = (RAW_UNION, TYPED, STANDARDISED, CLEAN, DEDUPED, PUBLISHED)


class StageNotReady(RuntimeError):
    """Raised when a required stage is missing, uncommitted or stale."""


class StageStore:
    """Reads and writes the stage tables of a warehouse and tracks which are complete.

    Runs have sequential IDs. Before writing any data, a run records its start step, which
    invalidates that stage and all downstream stages. A stage is complete if no run has invalidated
    it since it was committed.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.tables = {stage.name: warehouse.table(stage.table) for stage in STAGES}
        self._runs_folder = f"{warehouse.path}/_staging_runs"

    def begin_run(self, start_step: int) -> int:
        run_id = max(self._first_steps(), default=0) + 1
        files.touch(self.warehouse.spark, f"{self._runs_folder}/{run_id}-{start_step}")
        return run_id

    def completed_runs(self) -> list[int]:
        """Return the ID of the run that built each stage, stopping at the first incomplete stage."""
        return list(takewhile(bool, map(self._completed_in, STAGES)))

    def read(self, stage: Stage) -> DataFrame:
        if not self._completed_in(stage):
            raise StageNotReady(
                f"{self.warehouse.path} has no complete '{stage.name}' stage."
            )
        return self.tables[stage.name].read()

    def store(
        self,
        stage: Stage,
        df: DataFrame,
        run_id: int,
        row_count: int | Observation | None = None,
        before_commit: Callable[[Stage], None] | None = None,
    ) -> int:
        """Write, validate and commit a stage, and return its row count.

        For the published stage, ``df`` must include the audit columns. They are written to the
        quality log, which is committed atomically with the stage. ``row_count`` is the expected row
        count, or an observation that collects it as the ``rows`` metric during the write.
        """
        written_count, companions = 0, {}
        if stage is PUBLISHED:
            companions[self.warehouse.table(QUALITY_LOG)] = (
                staging.select_audit_columns(df)
            )
            df = staging.select_published_columns(df)

        def validate_output(written_df: DataFrame, *audit_logs: DataFrame) -> None:
            nonlocal written_count
            expected = (
                row_count.get["rows"]
                if isinstance(row_count, Observation)
                else row_count
            )
            written_count = stage.validate(written_df, expected)
            for audit_log in audit_logs:
                validate(audit_log, QUALITY_LOG, row_count=written_count)
            if before_commit:
                before_commit(stage)

        self.tables[stage.name].replace(
            df, str(run_id), validate_output, companions=companions
        )
        return written_count

    def _first_steps(self) -> dict[int, int]:
        markers = files.list_names(self.warehouse.spark, self._runs_folder)
        return dict(map(int, marker.split("-")) for marker in markers)

    def _completed_in(self, stage: Stage) -> int:
        """Return the ID of the run that built a stage, or 0 if the stage is not complete."""
        built_by = int(self.tables[stage.name].last_label() or 0)
        step = STAGES.index(stage)
        is_stale = any(
            run_id > built_by and start <= step
            for run_id, start in self._first_steps().items()
        )
        return 0 if is_stale else built_by


class StagingChain(StageStore):
    """Builds each stage from the persisted previous stage and validates it before committing.

    ``before_commit`` is called with each stage after it is written and validated. ``feeds`` are
    the lineage tags of the feeds to read.
    """

    def __init__(
        self,
        data_dir: str,
        warehouse: Warehouse,
        before_commit: Callable[[Stage], None] | None = None,
        feeds: Collection[str] = tuple(FEED_TABLES),
    ):
        super().__init__(warehouse)
        self.spark = warehouse.spark
        self.data_dir = data_dir
        self.before_commit = before_commit
        self.feeds = feeds

    def run(self, resume: bool = False) -> DataFrame:
        """Build all stages, or only incomplete ones if ``resume``, and return the published orders."""
        steps = range(len(self.completed_runs()) if resume else 0, len(STAGES))
        row_count = None
        if steps:
            run_id = self.begin_run(steps[0])
            for step in steps:
                row_count = self._build(step, run_id, row_count)
        return self.read(PUBLISHED)

    def run_step(self, step: int) -> DataFrame:
        """Build one stage from the persisted output of the previous step."""
        if not 0 <= step < len(STAGES):
            raise ValueError(f"step must be from 0 to {len(STAGES) - 1}, not {step}")
        if step and not self._completed_in(STAGES[step - 1]):
            raise StageNotReady(
                f"Step {step} needs a complete '{STAGES[step - 1].name}' stage."
            )
        self._build(step, self.begin_run(step))
        return self.read(STAGES[step])

    def _input(self, step: int) -> DataFrame:
        if step == 0:
            return staging.stack_feeds(
                read_feeds(self.spark, self.data_dir, self.feeds)
            )
        return self.read(STAGES[step - 1])

    def _transform(self, stage: Stage, df: DataFrame) -> DataFrame:
        if stage is TYPED:
            return staging.cast_types(df)
        if stage is STANDARDISED:
            return staging.standardise(df)
        if stage is CLEAN:
            return staging.fill_countries(df, read_cities(self.spark, self.data_dir))
        if stage is DEDUPED:
            return staging.deduplicate_stored_orders(df)
        return df

    def _build(self, step: int, run_id: int, input_count: int | None = None) -> int:
        """Build and persist one stage, and return its row count."""
        stage = STAGES[step]
        input_df = self._input(step)
        expected = None
        if stage is RAW_UNION:
            # Count rows with an observation during the write, so the feeds are scanned only once.
            expected = Observation()
            input_df = input_df.observe(expected, count("*").alias("rows"))
        elif stage.keeps_every_row:
            expected = input_df.count() if input_count is None else input_count
        return self.store(
            stage,
            self._transform(stage, input_df),
            run_id,
            expected,
            self.before_commit,
        )
