"""Enrich each action with its job's region and its school's region and city.

IDs are matched as exact strings, except that numerically typed school IDs are matched by value. Unmatched
actions get nulls, and a duplicate lookup ID produces one row per match.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import NumericType

from tabsieve.concurrency import run_concurrently
from tabsieve.functions.fields import ZERO_PATTERN, integer_value, is_integer_text
from tabsieve.operators.actions import ACTION_COLUMNS
from tabsieve.operators.lookup import Lookup, fact_salts_sql, left_join, plan_salting
from tabsieve.operators.postings import POSTING_FIELDS
from tabsieve.sources.tables import SCHOOL_COLUMNS

# The columns of the enriched table, in order.
ENRICHED_COLUMNS = (
    "regionId",
    "region_code",
    "city_code",
    "bg",
    "UserID",
    "s_JobId",
    "s_SchoolId",
    "action",
)

# Two left joins, salted to spread hot keys across tasks; see tabsieve.operators.lookup. The placeholders refer
# to the parsed inputs with salting columns added, which exist only for this statement.
ENRICH_STATEMENT = f"""
WITH a AS (
    SELECT *, explode_outer({fact_salts_sql("job_grid", "s_JobId", "line_id")}) AS job_salt
    FROM {{actions}}
    WHERE bg = '0' OR bg RLIKE :zero_text
),
p AS (SELECT *, explode_outer(salts) AS salt FROM {{postings}}),
s AS (SELECT *, explode_outer(salts) AS salt FROM {{schools}}),
j AS (
    SELECT a.*, p.regionId, explode_outer({fact_salts_sql("school_grid", "school_key", "line_id, row_id")}) AS school_salt
    FROM a LEFT JOIN p ON a.s_JobId = p.JobId AND a.job_salt = p.salt
    WHERE p.JobId IS NOT NULL OR coalesce(job_grid.lookup_parts, 1) = 1
)
SELECT j.regionId, s.region_code, s.city_code, j.bg, j.UserID, j.s_JobId, j.s_SchoolId, j.action
FROM j LEFT JOIN s ON j.school_key = s.id AND j.school_salt = s.salt
WHERE s.id IS NOT NULL OR coalesce(school_grid.lookup_parts, 1) = 1
"""


def register_input_views(
    actions: DataFrame, postings: DataFrame, schools: DataFrame
) -> None:
    """Register the unfiltered inputs as temp views ``parsed_actions``, ``parsed_postings`` and ``parsed_schools``."""
    actions.select(*ACTION_COLUMNS).drop("line_id").createOrReplaceTempView(
        "parsed_actions"
    )
    postings.select(*POSTING_FIELDS).createOrReplaceTempView("parsed_postings")
    schools.select(*SCHOOL_COLUMNS).createOrReplaceTempView("parsed_schools")


def with_numeric_ids(schools: DataFrame) -> DataFrame:
    """Convert string school IDs to integers so that '01' and '+1' both match '1'."""
    return schools.withColumn("id", integer_value(col("id")))


def build_job_lookup(postings: DataFrame) -> Lookup:
    """Build the postings lookup for valid actions, dropping placeholder IDs such as '' before the join shuffle."""
    return Lookup.prepare(
        postings.filter(is_integer_text(col("JobId"))), "JobId", col("s_JobId")
    )


def build_school_lookup(schools: DataFrame) -> Lookup:
    """Build the schools lookup for valid actions. Numeric IDs outside the signed 64-bit range never match."""
    lookup_key = col("id")
    fact_key = col("s_SchoolId")
    if not isinstance(schools.schema["id"].dataType, NumericType):
        return Lookup.prepare(
            schools.filter(is_integer_text(lookup_key)), "id", fact_key
        )
    integer_id_schools = schools.filter(lookup_key % 1 == 0).withColumn(
        "id", lookup_key.try_cast("bigint")
    )
    return Lookup.prepare(integer_id_schools, "id", fact_key.try_cast("bigint"))


def build_lookups(postings: DataFrame, schools: DataFrame) -> list[Lookup]:
    """Build the job and school lookups concurrently."""
    return run_concurrently(
        postings.sparkSession,
        lambda: build_job_lookup(postings),
        lambda: build_school_lookup(schools),
    )


@dataclass(frozen=True)
class Enricher:
    """Job and school lookups, prepared once and reused across action batches."""

    jobs: Lookup
    schools: Lookup

    @classmethod
    def prepare(cls, postings: DataFrame, schools: DataFrame) -> Self:
        school_locations = schools.select("id", "region_code", "city_code")
        return cls(
            *build_lookups(postings.select("JobId", "regionId"), school_locations)
        )

    def narrowed_to(self, actions: DataFrame) -> Self:
        """Prune both lookups for one micro-batch; see ``Lookup.narrowed_to``."""
        return type(self)(
            self.jobs.narrowed_to(actions), self.schools.narrowed_to(actions)
        )

    def enrich(self, actions: DataFrame, *extra_lookups: Lookup) -> DataFrame:
        """Left join valid actions to the job and school lookups and any ``extra_lookups``."""
        return left_join(actions, self.jobs, self.schools, *extra_lookups)

    def enrich_with_sql(self, actions: DataFrame) -> DataFrame:
        """Filter valid actions to ``bg`` group 0 and enrich them in a single SQL statement."""
        job_plan, school_plan = plan_salting(actions, [self.jobs, self.schools])
        keyed_actions = job_plan.with_grid(
            actions, self.jobs.on, "job_grid"
        ).withColumn("school_key", self.schools.on)
        return actions.sparkSession.sql(
            ENRICH_STATEMENT,
            args={"zero_text": ZERO_PATTERN},
            actions=school_plan.with_grid(
                keyed_actions, col("school_key"), "school_grid"
            ),
            postings=job_plan.salt_lookup(),
            schools=school_plan.salt_lookup(),
        )


def count_job_copies(postings: DataFrame, *group_cols: str) -> DataFrame:
    """Count postings by job ID and ``group_cols`` into a ``job_copies`` column.

    Reports that only count enriched rows join this and use the count as a weight to avoid join fan-out.
    """
    return postings.groupBy("JobId", *group_cols).agg(count("*").alias("job_copies"))


def count_school_copies(schools: DataFrame, *group_cols: str) -> DataFrame:
    """Count schools by ID and ``group_cols`` into a ``school_copies`` column; see ``count_job_copies``."""
    return schools.groupBy("id", *group_cols).agg(count("*").alias("school_copies"))


def left_join_row_count(match_count_col: str) -> Column:
    """Return the number of rows a left join produces for an action: its match count, or 1 if unmatched."""
    return coalesce(match_count_col, lit(1))


def enriched_row_count() -> Column:
    """Return the number of enriched rows per action, using the joined ``job_copies`` and ``school_copies`` columns."""
    return left_join_row_count("job_copies") * left_join_row_count("school_copies")
