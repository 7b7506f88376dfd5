"""Read the input folder, which holds one Parquet file or folder named `<name>.parquet` per feed or table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from daybook.folders import Folder

_PRICE_COLUMNS_DDL = "open double, high double, low double, close double"

SCHEMAS = {
    "symbol_bars": f"bar_id bigint, symbol string, fetched_at timestamp_ntz, bar_time string, {_PRICE_COLUMNS_DDL}, volume double",
    "series_payloads": "payload_id bigint, symbol string, fetched_at timestamp_ntz, payload string",
    "wide_downloads": "download_id bigint, fetched_at timestamp_ntz, symbols string, headings array<array<string>>",
    "wide_rows": "download_id bigint, row_no int, date_text string, cells array<string>",
    "watchlists": "list_id bigint, symbols string",
    "stock_prices": (
        f"trade_date date, symbol string, {_PRICE_COLUMNS_DDL}, adj_close double, volume bigint, load_ts timestamp_ntz"
    ),
    "recent_prices": f"symbol string, trade_datetime timestamp_ntz, {_PRICE_COLUMNS_DDL}, volume bigint, load_ts timestamp_ntz",
    "model_forecasts": (
        "symbol string, ts date, predicted_close double, model_name string, trained_at timestamp_ntz, "
        "horizon_d int, load_ts timestamp_ntz"
    ),
    "user_session_channel": "userid bigint, sessionid string, channel string, loaded_on date",
    "session_timestamp": "sessionid string, ts timestamp_ntz, loaded_on date",
    "session_snapshot": (
        "userid bigint, sessionid string, channel string, ts timestamp_ntz, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz"
    ),
    "session_files": "drop_id bigint, file_name string, landed_at timestamp_ntz, content string",
    "events": "user_id bigint, ts timestamp_ntz, value double",
}

# Evenly distributed repartition keys for datasets that are expensive to parse relative to their size on disk.
EXPENSIVE_PARSE_KEYS = {"series_payloads": "payload_id"}
BYTES_WORTH_SPREADING = 2**20


@dataclass(frozen=True)
class Inputs:
    """Batch and streaming readers for the datasets in `folder`.

    By default, a stream reads all pending files in one micro-batch, so a backlog is merged with the stored rows
    only once. Set `files_per_batch` for smaller micro-batches.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        return Folder(self.spark, self.path(name)).exists()

    def read(self, name: str) -> DataFrame:
        return self._on_every_core(name, self._scan(name))

    def sessions(self) -> tuple[DataFrame, DataFrame]:
        """Read the session channel and session timestamp datasets."""
        return self.read("user_session_channel"), self.read("session_timestamp")

    def wide_downloads(self) -> tuple[DataFrame, DataFrame]:
        """Read the wide download metadata and data rows."""
        return self.read("wide_downloads"), self.read("wide_rows")

    def stream(self, name: str) -> DataFrame:
        """Read the dataset as a stream that processes each new file once."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        # A glob pattern lets the path match either a single file or a folder.
        pattern = f"{self.folder}/{{{name}.parquet}}"
        return self._on_every_core(
            name,
            self.spark.readStream.schema(SCHEMAS[name])
            .options(**options)
            .parquet(pattern),
        )

    def _scan(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def _on_every_core(self, name: str, df: DataFrame) -> DataFrame:
        """Repartition an expensive-to-parse dataset if it exceeds the size threshold and has fewer files than cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        has_few_files = (
            name in EXPENSIVE_PARSE_KEYS
            and len(self._scan(name).inputFiles()) < num_cores
        )
        if (
            has_few_files
            and Folder(self.spark, self.path(name)).size() > BYTES_WORTH_SPREADING
        ):
            return df.repartition(num_cores, EXPENSIVE_PARSE_KEYS[name])
        return df
