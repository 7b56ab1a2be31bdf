"""Masking of user IDs and message text so that activity can be shared."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askledger.operators.activity import TEXT_COLUMNS
from askledger.schemas import ENTRY_KEY_COLUMNS
from askledger.vocabulary import REDACTION_MARKER

SENSITIVE_COLUMNS = ("user_id", *TEXT_COLUMNS)


def mask_activity(activity: DataFrame, app_settings: DataFrame) -> DataFrame:
    """Mask user IDs and text in parsed activity, except for apps allowed to log plain text.

    `app_settings` has one row per app. An app is exempt only if both logging and sensitive logging
    are enabled, so unknown apps and apps with unset flags are masked. Nulls are preserved, and raw
    payloads are dropped.
    """
    allows_plaintext = F.col("observability_enabled") & F.col(
        "sensitive_logging_enabled"
    )
    exempt_apps = app_settings.where(allows_plaintext).select(
        "engine_id", F.lit(False).alias("masked")
    )

    def mask_column(name: str) -> Column:
        should_mask = F.col("masked") & F.col(name).isNotNull()
        return F.when(should_mask, REDACTION_MARKER).otherwise(F.col(name)).alias(name)

    return (
        activity.select(*ENTRY_KEY_COLUMNS, "method", "engine_id", *SENSITIVE_COLUMNS)
        .join(exempt_apps, "engine_id", "left")
        .fillna({"masked": True})
        .select(
            *ENTRY_KEY_COLUMNS,
            "method",
            "engine_id",
            "masked",
            *map(mask_column, SENSITIVE_COLUMNS)
        )
    )
