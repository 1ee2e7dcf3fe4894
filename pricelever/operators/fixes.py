"""Apply corrections to the raw panel and track the resulting changes to estimates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, struct

from pricelever.functions.formulas import add_derived_columns, to_aliased_columns
from pricelever.operators.estimation import ESTIMATE_FIELDS, PRICE_RANGE_FIELDS
from pricelever.operators.ordering import first_per_key
from pricelever.workspace import materialize

CORRECTED_COLUMNS = ("product", "category", "price", "demand")
_IS_VALID = "(obs_id IS NOT NULL AND coalesce(fix_kind IN ('upsert', 'delete'), false))"


def get_invalid_fixes(fixes: DataFrame) -> DataFrame:
    """Return the distinct invalid fixes with their rejection `reason`."""
    reason_expr = "if(obs_id IS NULL, 'missing_obs_id', 'unknown_kind')"
    return add_derived_columns(
        fixes.filter(f"NOT {_IS_VALID}").distinct(), reason=reason_expr
    )


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the most recently issued valid fix for each `obs_id`."""
    return first_per_key(
        fixes.filter(_IS_VALID), ["obs_id"], [desc("issued_at"), desc("fix_id")]
    )


def apply_fixes(panel: DataFrame, latest_fixes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to the panel, tagging each corrected row with its `fix_id`.

    `latest_fixes` is the materialized output of `get_latest_fixes`. A full outer join would always shuffle
    the panel. These left joins avoid that shuffle whenever Spark finds the fixes small enough to broadcast.
    """
    fix_structs = latest_fixes.select(
        "obs_id", struct("fix_id", "fix_kind", *CORRECTED_COLUMNS).alias("fix")
    )
    panel = add_derived_columns(panel, fix_id="bigint(NULL)")
    updated_columns = {
        name: expr(f"nvl2(fix, fix.{name}, {name})")
        for name in (*CORRECTED_COLUMNS, "fix_id")
    }
    retained_rows = panel.join(fix_structs, "obs_id", "left").filter(
        "NOT fix.fix_kind <=> 'delete'"
    )

    upserts = fix_structs.filter("fix.fix_kind = 'upsert'")
    existing_ids = (
        panel.select("obs_id").join(upserts, "obs_id", "left_semi").distinct()
    )
    inserts = (
        upserts.join(existing_ids, "obs_id", "left_anti")
        .select("obs_id", "fix.*")
        .drop("fix_kind")
    )
    return (
        retained_rows.withColumns(updated_columns)
        .drop("fix")
        .unionByName(inserts, allowMissingColumns=True)
    )


def diff_estimates(stored: DataFrame, refitted: DataFrame) -> DataFrame:
    """Return `old` and `new` structs for each product whose estimate or price range changed."""
    estimate_struct = struct(*ESTIMATE_FIELDS, *PRICE_RANGE_FIELDS)
    old = stored.select("product", estimate_struct.alias("old"))
    new = refitted.select("product", estimate_struct.alias("new"))
    return materialize(old.join(new, "product", "full").filter("NOT old <=> new"))


def apply_estimate_changes(estimates: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the changes from `diff_estimates` into the estimates."""
    upserts = changes.filter("new IS NOT NULL").select("product", "new.*")
    return estimates.join(changes, "product", "left_anti").unionByName(upserts)


def describe_changes(changes: DataFrame) -> DataFrame:
    """Classify each estimate change as an insert, update or delete, with old and new values of the key metrics."""
    change_kind_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    metrics = {
        f"{side}_{name}": f"{side}.{name}"
        for name in ("n", "elasticity", "reliable")
        for side in ("old", "new")
    }
    is_unchanged = " AND ".join(
        f"old.{name} <=> new.{name}" for name in ESTIMATE_FIELDS
    )
    return changes.filter(f"NOT ({is_unchanged})").select(
        "product", *to_aliased_columns(change_kind=change_kind_expr, **metrics)
    )
