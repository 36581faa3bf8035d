"""Named queries and batch jobs over a folder of feed tables.

Each public function takes ``(spark, folder)``, where ``folder`` holds the feed
tables as ``vehicle_positions.parquet``, ``route_stops.parquet`` and
``position_updates.parquet``, and returns a DataFrame. Jobs that write tables
put them under the session's shared folder (see ``stopcast.storage``).
"""
