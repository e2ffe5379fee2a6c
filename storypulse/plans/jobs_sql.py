"""DuckDB reference SQL for the CSV exports and the enrichment job, used as expected results in tests."""

from pyspark.sql.types import StructType

from storypulse.plans.engagement_sql import CURRENT_POSTS, TIER_LIST, with_tiers
from storypulse.plans.text_sql import SCORE_COLUMNS, STYLE_COLUMNS, text_features_sql
from storypulse.sources.schemas import FEATURES, PREDICTIONS

_CSV_ROUND_TRIP_TEMPLATES = {
    "double": "if(isnan({0}), NULL, {0}) AS {0}",
    "string": "nullif({0}, '') AS {0}",
}


def _csv_round_trip_columns(schema: StructType) -> str:
    return ", ".join(
        _CSV_ROUND_TRIP_TEMPLATES.get(field.dataType.simpleString(), "{0}").format(
            field.name
        )
        for field in schema
    )


FEATURE_TABLE_HANDOFF = f"SELECT {_csv_round_trip_columns(FEATURES)}, tier_enc FROM post_features LEFT JOIN {TIER_LIST} USING (tier)"

PREDICTIONS_HANDOFF = f"SELECT {_csv_round_trip_columns(PREDICTIONS)}, year(dt)::INT AS year FROM post_predictions"

FEATURES_WITHOUT_TOPICS = f"""
SELECT post_id, dt, year(dt)::INT AS year, month(dt)::INT AS month, (isodow(dt) - 1)::INT AS dayofweek,
       hour(dt)::INT AS hour, {STYLE_COLUMNS}, {SCORE_COLUMNS}, sentiment_label, entity_count, note_count,
       CASE WHEN note_count >= 0 THEN ln(1 + note_count::DOUBLE) END AS log_notes, tier
FROM {text_features_sql(with_tiers(CURRENT_POSTS), "body")}
"""
