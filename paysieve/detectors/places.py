"""Reverse geocode payments to cities and detect payments made outside the sender's home city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysieve.analytics.payments import is_valid
from paysieve.functions.geo import bbox_contains, distance_km, is_valid_coordinate
from paysieve.operators.skew import size_aware_join

_CELL_COLUMNS = ("cell_lat", "cell_lon")
_BYTES_PER_BOX = 100


class CityGridIndex:
    """Spatial index of city bounding boxes on a one-degree grid, which turns point lookups into an equi-join."""

    def __init__(self, city_boxes: DataFrame) -> None:
        self._boxes = city_boxes.select(F.struct("*").alias("box"))
        bbox = F.col("box")
        self._cells = (
            self._boxes.where(~F.isnan(bbox["lat_max"] + bbox["lon_max"]))
            .withColumn(
                "cell_lat",
                F.explode(
                    F.sequence(
                        _to_grid_cell(bbox["lat_min"], 90),
                        _to_grid_cell(bbox["lat_max"], 90),
                    )
                ),
            )
            .withColumn(
                "cell_lon",
                F.explode(
                    F.sequence(
                        _to_grid_cell(bbox["lon_min"], 180),
                        _to_grid_cell(bbox["lon_max"], 180),
                    )
                ),
            )
        )
        entry_bytes = (
            F.octet_length(F.concat(bbox["city"], bbox["country"])) + _BYTES_PER_BOX
        )
        self._n_bytes = (
            self._cells.select(bbox)
            .union(self._boxes)
            .agg(F.sum(entry_bytes))
            .first()[0]
            or 0
        )

    def with_home(self, payments: DataFrame) -> DataFrame:
        """Add the bounding box of ``sender_city`` as ``home``, dropping payments whose city is not in the index."""
        home_lookup = self._boxes.select(
            F.col("box.city").alias("sender_city"), F.col("box").alias("home")
        )
        return size_aware_join(
            payments, home_lookup, ["sender_city"], "inner", lookup_bytes=self._n_bytes
        )

    def with_places(self, payments: DataFrame) -> DataFrame:
        """Add ``places``: the bounding boxes containing the sender's coordinates, sorted by city; null or empty if none."""
        lat = F.col("sender_lat")
        lon = F.col("sender_lon")
        grid = self._cells.groupBy(*_CELL_COLUMNS).agg(
            F.sort_array(F.collect_list("box")).alias("places")
        )
        bucketed = payments.withColumns(
            {"cell_lat": _to_grid_cell(lat, 90), "cell_lon": _to_grid_cell(lon, 180)}
        )
        candidates = size_aware_join(
            bucketed, grid, _CELL_COLUMNS, "left", lookup_bytes=self._n_bytes
        )
        return candidates.withColumn(
            "places", F.filter("places", lambda bbox: bbox_contains(bbox, lat, lon))
        ).drop(*_CELL_COLUMNS)


def _to_grid_cell(degrees: Column, limit: int) -> Column:
    return F.floor(F.greatest(F.least(degrees, F.lit(limit)), F.lit(-limit)))


def detect_payments_outside_home_city(
    payments: DataFrame, city_index: CityGridIndex
) -> DataFrame:
    """Return valid payments made outside the bounding box of the sender's home city, with the matched city, if any."""
    lat = F.col("sender_lat")
    lon = F.col("sender_lon")
    home_bbox = F.col("home")
    valid_payments = payments.where(is_valid() & is_valid_coordinate(lat, lon)).select(
        "tx_id", "sender_id", "tx_ts", "sender_city", lat, lon
    )
    anomalies = city_index.with_places(
        city_index.with_home(valid_payments).where(~bbox_contains(home_bbox, lat, lon))
    )
    matched_bbox = F.get("places", 0)
    home_centroid = (home_bbox["lat_min"] + home_bbox["lat_max"]) / 2, (
        home_bbox["lon_min"] + home_bbox["lon_max"]
    ) / 2
    # Deduplicate last so that only the few anomalous rows are shuffled.
    return anomalies.select(
        "tx_id",
        "sender_id",
        "sender_city",
        matched_bbox["city"].alias("located_city"),
        (matched_bbox["country"] == home_bbox["country"]).alias("same_country"),
        matched_bbox["high_risk"].alias("high_risk"),
        distance_km(lat, lon, *home_centroid).alias("distance_km"),
        "tx_ts",
    ).distinct()
