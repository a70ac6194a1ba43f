"""DuckDB SQL for the trip version history."""

TRIP_VERSION_HISTORY = """
    SELECT trip_id, (row_number() OVER in_order)::INTEGER AS version, sent_at AS valid_from,
           lead(sent_at) OVER in_order AS valid_to, message_id, revision, voided,
           tpep_pickup_datetime, passenger_count, total_amount, pulocationid
    FROM (SELECT DISTINCT * FROM trip_feed) AS own
    WHERE NOT EXISTS (
        SELECT 1 FROM trip_feed AS rival
        WHERE rival.trip_id = own.trip_id AND rival.sent_at <= own.sent_at
          AND (rival.revision, rival.message_id) > (own.revision, own.message_id)
    )
    WINDOW in_order AS (PARTITION BY trip_id ORDER BY sent_at)
"""
