"""Streaming job that answers station finder search requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    collect_list,
    collect_set,
    sort_array,
    struct,
    unix_date,
)

from gridlens.functions.clock import utc_date
from gridlens.operators.geocoding import build_gazetteer, geocode, request_outcome
from gridlens.operators.markers import MAX_RESULTS
from gridlens.operators.nearest import StationIndex
from gridlens.runtime import materialize
from gridlens.streaming.job import StreamJob
from gridlens.streaming.restating import DAY, append_by_day, read_days


class SearchAnswers(StreamJob):
    """Appends one row per request to ``answers``, with the IDs of the stations nearest to the requested place.

    Nearest stations are precomputed for every gazetteer name, so each batch needs only a join. Duplicate
    requests share a timestamp however late they arrive, so deduplication checks only that day's answers.
    """

    feeds = ("search_requests",)

    def __init__(
        self, spark: SparkSession, folder: str, places: DataFrame, markers: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.output = self.table("answers")
        gazetteer = build_gazetteer(places)
        nearest = StationIndex.build(markers, MAX_RESULTS).nearest(gazetteer)
        sorted_ids = sort_array(collect_list(struct("nearness", "station_id")))[
            "station_id"
        ]
        stations_by_place = nearest.groupBy("place_id").agg(
            sorted_ids.alias("station_ids")
        )
        self.by_name = materialize(
            gazetteer.select("name_key", "place_id").join(
                stations_by_place, "place_id", "left"
            )
        )

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.withColumn(DAY, utc_date("requested_at"))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.output.latest(before=batch_id):
            days = batch.agg(collect_set(unix_date(DAY))).first()[0]
            batch = batch.join(
                read_days(self.output, days, before=batch_id), "request_id", "left_anti"
            )
        station_ids = coalesce("station_ids", array().cast("array<long>")).alias(
            "station_ids"
        )
        status = request_outcome(array_size("station_ids")).alias("status")
        answers = geocode(batch, self.by_name).select(
            "request_id", "place_id", status, station_ids, DAY
        )
        append_by_day(self.output, answers, batch_id)

    def result(self) -> DataFrame:
        return super().result().drop(DAY)
