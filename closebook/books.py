"""Access to a set of raw tables and the models derived from them."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.operators.lines import (
    QuoteConvention,
    classify_accounts,
    ledger_posted_eur,
    pnl_lines,
    posted_lines,
)
from closebook.operators.mart import pnl_monthly
from closebook.operators.staging import stage
from closebook.operators.weighted import find_shared_accounts, build_weighted_lines
from closebook.sources import schemas
from closebook.sources.schemas import Table
from closebook.sources.tables import Source

MART_TABLE = "pnl_monthly"

# Properties committed with the mart: the FX quote convention and the input table versions.
QUOTE_PROPERTY = "pnl_monthly.quote"
INPUTS_PROPERTY = "pnl_monthly.inputs"


class Books:
    """Models derived from a set of raw tables, exposed as lazy DataFrames.

    Tables are opened on first use. No model is computed or persisted here, though a large ledger
    is sampled to detect skewed keys. If a stored mart exists, its FX quote convention is the
    default, and reports read from it as long as its inputs are unchanged.
    """

    def __init__(
        self,
        read_table: Callable[[Table], DataFrame],
        quote: QuoteConvention = "multiplier",
        source: Source | None = None,
    ):
        self.raw = cache(read_table)
        self.quote = quote
        self._source = source

    @classmethod
    def read(
        cls, spark: SparkSession, source: str, quote: QuoteConvention | None = None
    ) -> Books:
        """Open a source. See :class:`~closebook.sources.tables.Source` for supported types."""
        tables = Source(spark, source)
        return cls(
            tables.scan, quote or tables.marks.get(QUOTE_PROPERTY, "multiplier"), tables
        )

    def replacing(self, table: Table, df: DataFrame) -> Books:
        """Return a copy with one raw table replaced by ``df``. The copy has no stored mart."""
        return Books(
            lambda requested: df if requested == table else self.raw(requested),
            self.quote,
        )

    def mart_marks(self, location: str) -> dict:
        """Return the properties to commit with the mart. Call before opening any table.

        Input versions are only needed when the mart is stored in the same location as its inputs.
        """
        is_colocated = self._source is not None and self._source.is_at(location)
        versions = [
            self._source.version(table) for table in schemas.LINE_INPUTS if is_colocated
        ]
        return {QUOTE_PROPERTY: self.quote, INPUTS_PROPERTY: versions}

    @cached_property
    def stored_mart(self) -> DataFrame | None:
        """The source's committed mart, if any. Data quality checks run against it."""
        return None if self._source is None else self._source.committed(MART_TABLE)

    @cached_property
    def has_current_mart(self) -> bool:
        """Whether a stored mart is up to date. Assumed so if there is no ledger to compare with."""
        if self.stored_mart is None:
            return False
        expected = self.mart_marks(self._source.location)
        return (
            expected.items() <= self._source.marks.items()
            or expected[INPUTS_PROPERTY][0] is None
        )

    def staged(self, table: Table) -> DataFrame:
        return stage(self.raw(table), table)

    def weigh(self, df: DataFrame) -> DataFrame:
        """Build weighted lines from any subset of the staged ledger. Requires ``account_type``."""
        return build_weighted_lines(
            df, self.multipliers, find_shared_accounts(self.crm), self.ledger
        )

    @cached_property
    def ledger(self) -> DataFrame:
        return self.staged(schemas.LEDGER)

    @cached_property
    def journals(self) -> DataFrame:
        return self.staged(schemas.JOURNALS)

    @cached_property
    def rates(self) -> DataFrame:
        return self.staged(schemas.FX_RATES)

    @cached_property
    def multipliers(self) -> DataFrame:
        """FX rates normalized to EUR per currency unit, regardless of the quote convention."""
        if self.quote == "multiplier":
            return self.rates
        return self.rates.withColumn(
            "rate_to_eur", F.expr("try_divide(1, rate_to_eur)")
        )

    @cached_property
    def accounts(self) -> DataFrame:
        return self.staged(schemas.ACCOUNTS)

    @cached_property
    def crm(self) -> DataFrame:
        return self.staged(schemas.CRM_CUSTOMERS)

    @cached_property
    def erp(self) -> DataFrame:
        return self.staged(schemas.ERP_CUSTOMERS)

    @cached_property
    def posted(self) -> DataFrame:
        """The staged ledger, filtered to posted journals."""
        return posted_lines(self.ledger, self.journals)

    @cached_property
    def lines(self) -> DataFrame:
        """The line-level fact table."""
        return ledger_posted_eur(
            self.ledger, self.journals, self.rates, self.accounts, self.crm, self.quote
        )

    @cached_property
    def mart(self) -> DataFrame:
        """The monthly P&L mart, read from storage if up to date and recomputed otherwise."""
        return self.stored_mart if self.has_current_mart else pnl_monthly(self.lines)

    @cached_property
    def weighted_lines(self) -> DataFrame:
        """One weighted line per posted ledger row, with its journal's ``posted_at``."""
        classified = classify_accounts(self.ledger, self.accounts)
        return self.weigh(
            posted_lines(classified, self.journals, "posted_at", ledger=self.ledger)
        )

    @cached_property
    def weighted_pnl_lines(self) -> DataFrame:
        """Weighted P&L lines, which give the same totals as the mart without its wide shuffle."""
        return pnl_lines(self.weighted_lines)

    @cached_property
    def facts(self) -> DataFrame:
        """The cheapest source for the mart's measures, five dimension codes and month."""
        return self.stored_mart if self.has_current_mart else self.weighted_pnl_lines
