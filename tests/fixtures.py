"""Small hand-made incident rows with known answers."""

from datetime import datetime, timezone

# (id, Category, DayOfWeek, PdDistrict, X, Y)
INCIDENT_ROWS = [
    (1, "THEFT", "Monday", "NORTHERN", 0.0, 0.0),
    (2, "THEFT", "Monday", "NORTHERN", 10.0, 0.0),
    (3, "THEFT", "Tuesday", "CENTRAL", 2.0, 0.0),
    (4, "THEFT", "Monday", "CENTRAL", 5.0, 0.0),
    (5, "THEFT", "Tuesday", "NORTHERN", 0.0, 4.0),
    (6, "THEFT", "Friday", "NORTHERN", 12.0, 4.0),
    (7, "ASSAULT", "Monday", "NORTHERN", 1.0, 1.0),
    (8, "ASSAULT", "Tuesday", "CENTRAL", 2.0, 2.0),
    (9, "ASSAULT", "Monday", "CENTRAL", 3.0, 3.0),
    (10, "FRAUD", "Monday", "NORTHERN", 4.0, 4.0),
    (11, "ARSON", "Monday", "NORTHERN", 5.0, 5.0),
    (12, "GAMBLING", "Monday", "CENTRAL", 6.0, 6.0),
]

LOADED = datetime(2024, 1, 1, tzinfo=timezone.utc)


def incidents_df(spark, rows=INCIDENT_ROWS):
    from bramble.sources.tables import INCIDENTS_SCHEMA

    data = [(i, i, LOADED, cat, None, day, dist, None, None, x, y, LOADED) for i, cat, day, dist, x, y in rows]
    return spark.createDataFrame(data, INCIDENTS_SCHEMA)
