"""All pipeline stages from raw inputs to features, composed as one lazy query plan."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from loadloom.operators import (
    cleaning,
    features,
    geocoding,
    history,
    hourly,
    readings,
    stations,
    usage,
    weather,
)
from loadloom.operators.shaping import with_columns
from loadloom.operators.station_usage import REPORT_ATTRIBUTES
from loadloom.schemas import KEY_COLUMNS
from loadloom.session import tune_session
from loadloom.settings import DEFAULT_SETTINGS, Settings
from loadloom.sources.raw import RawInputs
from loadloom.sources.storage import materialize


class Fleet:
    """Lazily chained DataFrames for a fleet of charging stations.

    Spark optimizes the full plan, so it prunes the joins, windows and columns a query does not
    need and scans the meter lines once. Only the narrow tables that modelling reads repeatedly
    are materialized, to scratch storage. Use the batch jobs to persist stage outputs.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        tune_session(spark)
        self.spark = spark
        self.raw = RawInputs(spark, data_dir, settings.time_zone)
        self.settings = settings

    @cached_property
    def lines(self) -> DataFrame:
        """Raw data lines from the meter files."""
        lines_df = self.raw.read("load_days", costly=True)
        limit = self.settings.trial_stations
        return lines_df if limit is None else readings.limit_stations(lines_df, limit)

    @cached_property
    def files(self) -> DataFrame:
        """The meter files, with their headers."""
        return self.raw.read("load_files")

    @cached_property
    def workbooks(self) -> DataFrame:
        """The uploaded workbooks."""
        return self.raw.read("workbooks", costly=True)

    @cached_property
    def stations(self) -> DataFrame:
        """Station metadata with raw text values."""
        return stations.build_station_metadata(
            self.raw.read("participants"), self.raw.read("station_locations")
        )

    @cached_property
    def standard_stations(self) -> DataFrame:
        """Station metadata with standardised categories."""
        return stations.standardise_categories(self.stations)

    @cached_property
    def coordinates(self) -> DataFrame:
        """Geocoding results for every station with a known location."""
        locations_df = self.raw.read("station_locations")
        gazetteer_df = self.raw.read("gazetteer")
        return geocoding.geocode(locations_df, gazetteer_df, self.settings)

    @cached_property
    def annotations(self) -> DataFrame:
        """The demand-response event hours."""
        return hourly.aggregate_dr_records(self.raw.read("dr_records"))

    @cached_property
    def weather(self) -> DataFrame:
        """Hourly weather per city."""
        return weather.parse_hourly_weather(
            self.raw.read("weather_payloads"), self.settings
        )

    @cached_property
    def tallies(self) -> DataFrame:
        """Readings aggregated by station and hour, with demand-response event flags."""
        agg_df = readings.aggregate_hourly_readings(
            self.lines, self.files, hours=self._most_hours
        )
        flagged_df = hourly.flag_dr_events(agg_df, self.annotations)
        if self.settings.trim_blank_ends:
            return hourly.trim_blank_ends(self._by_station(flagged_df))
        return flagged_df

    @cached_property
    def hourly(self) -> DataFrame:
        """The unified hourly table."""
        return hourly.build_hourly_table(self.tallies, self.stations)

    @cached_property
    def build_summary(self) -> DataFrame:
        """Ingestion summary for each registered station."""
        return hourly.build_summary(self.tallies, self.stations)

    @cached_property
    def screened(self) -> DataFrame:
        """Hourly rows with cleaned loads and a ``kept`` flag for those that pass screening."""
        flagged_df = cleaning.compute_quality_flags(
            self._by_station(self.tallies), self.settings
        )
        return cleaning.screen(
            cleaning.clean_loads(flagged_df, self.settings),
            self.stations,
            self.settings,
        )

    @cached_property
    def repaired(self) -> DataFrame:
        """Hourly rows that pass screening, with gaps and negative loads corrected."""
        return self.screened.filter("kept")

    @cached_property
    def cleaned(self) -> DataFrame:
        """The cleaned hourly table."""
        flagged_df = cleaning.flag_outliers(self.repaired, self.settings)
        return cleaning.build_cleaned_table(
            flagged_df, self.stations, self.raw.read("holidays")
        )

    @cached_property
    def baseline(self) -> DataFrame:
        """Cleaned hourly rows that represent normal usage."""
        return usage.filter_baseline_hours(self.cleaned)

    @cached_property
    def cleaned_with_weather(self) -> DataFrame:
        """The cleaned table joined with hourly weather."""
        return weather.join_weather(self.cleaned, self.weather, self.settings)

    @cached_property
    def capped(self) -> DataFrame:
        """Hourly rows eligible for modelling, with capped load as the target."""
        loads_df = self.repaired.filter(features.IS_MODELLED).select(
            *KEY_COLUMNS, "load_kwh_clean"
        )
        return features.cap_load(loads_df, self.settings)

    @cached_property
    def feature_rows(self) -> DataFrame:
        """Materialized feature rows with only the columns needed for splits and naive forecasts."""
        lagged_df = history.add_history_features(self.capped, windows={})
        complete_df = features.filter_complete_rows(
            self._describe(lagged_df, self.standard_stations, self.weather)
        )
        return materialize(
            complete_df.selectExpr(*KEY_COLUMNS, "target", "load_lag_24h")
        )

    @cached_property
    def stored_loads(self) -> DataFrame:
        """Capped loads, materialized because encodings need a full pass before any row is final."""
        return materialize(self.capped)

    @cached_property
    def targets(self) -> DataFrame:
        """Materialized targets, repartitioned by station."""
        return self._by_station(self.stored_loads.select(*KEY_COLUMNS, "target"))

    @cached_property
    def modelled_stations(self) -> DataFrame:
        """Stations that have rows eligible for modelling."""
        return features.modelled_stations(
            self.stored_loads, self.standard_stations, self.settings
        )

    @cached_property
    def category_codes(self) -> DataFrame:
        """The integer code of each station category."""
        return features.category_codes(self.modelled_stations)

    @cached_property
    def encodings(self) -> DataFrame:
        """Each modelled station's attributes, encoded as features."""
        return features.encode_station_attributes(
            self.modelled_stations, self.category_codes
        )

    @cached_property
    def features(self) -> DataFrame:
        """The feature table."""
        return self.features_from(history.add_history_features(self.targets))

    def baseline_and_feature_rows(self) -> tuple[DataFrame, DataFrame]:
        """Compute ``baseline`` (projected for station statistics) and ``feature_rows`` in one pass.

        Both are subsets of the rows eligible for modelling, as are the rows that determine the
        outlier thresholds.
        """
        flagged_df = cleaning.flag_outliers(
            self.repaired.filter(features.IS_MODELLED), self.settings
        )
        lagged_df = history.add_history_features(
            features.cap_load(flagged_df, self.settings), windows={}
        )
        enriched_df = self._describe(lagged_df, self.standard_stations, self.weather)
        flag_cols = ["is_dr_event", "imputed_ffill", "load_flag_outlier"]
        usage_cols = ["load_kwh_clean", *REPORT_ATTRIBUTES]
        model_cols = ["target", "load_lag_24h"]
        is_complete = f"{features.is_complete()} AS is_complete"
        hourly_df = materialize(
            enriched_df.selectExpr(
                *KEY_COLUMNS, *usage_cols, *model_cols, *flag_cols, is_complete
            )
        )
        return (
            usage.filter_baseline_hours(hourly_df).select(*KEY_COLUMNS, *usage_cols),
            hourly_df.filter("is_complete").select(*KEY_COLUMNS, *model_cols),
        )

    def features_from(self, hourly_df: DataFrame) -> DataFrame:
        """Build feature rows from station-hours that already have target and history columns."""
        return self._finish(hourly_df, self.weather, self.encodings)

    def next_hour_features(self, fitted_df: DataFrame) -> DataFrame:
        """Build a feature row for each station's next hour, with the latest weather as of then.

        ``fitted_df`` is the training-time snapshot of ``modelled_stations``, whose caps, category
        codes and scaling are reused. Stations added since training use the same codes and scaling
        but their own caps.
        """
        unseen_df = self.modelled_stations.join(fitted_df, "customer_id", "left_anti")
        stations_df = fitted_df.unionByName(
            with_columns(unseen_df, {"fitted_on": "false"})
        )
        encodings_df = features.encode_station_attributes(
            stations_df, features.category_codes(fitted_df)
        )
        loads_df = self._by_station(self.stored_loads)
        targets_df = features.apply_stored_caps(loads_df, fitted_df).select(
            *KEY_COLUMNS, "target"
        )
        next_hour_df = materialize(history.build_next_hour_rows(targets_df))
        weather_keys_df = next_hour_df.join(
            self.modelled_stations, "customer_id"
        ).selectExpr(
            "timestamp_hour", f"{weather.weather_city_expr(self.settings)} AS city"
        )
        return self._finish(
            next_hour_df,
            weather.get_weather_as_of(self.weather, weather_keys_df),
            encodings_df,
        )

    @cached_property
    def _most_hours(self) -> int:
        return readings.estimate_max_hours(self.lines)

    def _by_station(self, hourly_df: DataFrame) -> DataFrame:
        return hourly.repartition_by_station(hourly_df, self._most_hours)

    def _finish(
        self, hourly_df: DataFrame, weather_df: DataFrame, encodings_df: DataFrame
    ) -> DataFrame:
        hourly_df = history.add_momentum_features(hourly_df)
        enriched_df = self._describe(hourly_df, self.modelled_stations, weather_df)
        with_calendar_df = cleaning.add_calendar_features(
            enriched_df, self.raw.read("holidays")
        )
        return features.build_feature_table(
            with_calendar_df, encodings_df, self.settings
        )

    def _describe(
        self, hourly_df: DataFrame, stations_df: DataFrame, weather_df: DataFrame
    ) -> DataFrame:
        """Join station attributes and weather, deferred to keep window function inputs narrow."""
        enriched_df = stations.join_stations(hourly_df, stations_df)
        return weather.join_weather(enriched_df, weather_df, self.settings)
