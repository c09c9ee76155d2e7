"""Job configuration for inputs, outputs and stream schedules, loaded from one TOML file."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field


def _require_one_of(setting: str, value: str, *choices: str) -> None:
    if value not in choices:
        raise ValueError(
            f"{setting} must be one of {', '.join(choices)}, not {value!r}"
        )


@dataclass(frozen=True)
class Inputs:
    """Source table locations: `<folder>/<table>.<format>`, unless overridden in `paths`."""

    folder: str
    format: str = "parquet"
    paths: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_one_of("inputs.format", self.format, "parquet", "csv")

    def path(self, table: str) -> str:
        return self.paths.get(table, f"{self.folder.rstrip('/')}/{table}.{self.format}")


@dataclass(frozen=True)
class TopicConfig:
    """Settings for the order topic, backed by Kafka, a folder or the default `order_events` input.

    `batch_messages` (Kafka) and `batch_bytes` (folder) limit the micro-batch size. The defaults
    scale with the core count: every batch scans the lookup tables, so fewer, larger batches clear
    a backlog more efficiently.
    """

    name: str = "order-events"
    kafka_servers: str | None = None
    kafka_partitions: int | None = None
    kafka_options: Mapping[str, str] = field(default_factory=dict)
    folder: str | None = None
    start_from: str = "earliest"
    batch_messages: int | None = None
    batch_bytes: int | None = None

    def __post_init__(self) -> None:
        _require_one_of("topic.start_from", self.start_from, "earliest", "latest")
        if self.kafka_servers and self.folder:
            raise ValueError("set either topic.kafka_servers or topic.folder, not both")

    def messages_per_batch(self, cores: int) -> int:
        return self.batch_messages or cores * 2_000_000

    def bytes_per_batch(self, cores: int) -> int:
        return self.batch_bytes or cores * (128 << 20)


@dataclass(frozen=True)
class StreamSchedule:
    """Trigger interval (`trigger_seconds`) and run duration (`run_seconds`) of a streaming query.

    With `drain`, the query instead processes all currently available data and then stops.
    """

    trigger_seconds: float = 2
    run_seconds: float = 3600
    drain: bool = False


@dataclass(frozen=True)
class DatabaseConfig:
    """JDBC settings for the database that receives a copy of the serving table.

    `url` is the server URL and `name` is the database to create on it. The password is read from
    the environment variable named by `password_env`, so it is never stored in a file.
    """

    url: str
    name: str = "shop"
    user: str | None = None
    password_env: str | None = None
    jdbc_class: str | None = None
    connections: int = 8

    def credentials(self) -> dict[str, str]:
        password = os.environ[self.password_env] if self.password_env else None
        jdbc_options = {
            "user": self.user,
            "password": password,
            "driver": self.jdbc_class,
        }
        return {
            option: value for option, value in jdbc_options.items() if value is not None
        }


@dataclass(frozen=True)
class Config:
    """Deployment settings. Without a `warehouse`, output tables last only for the session."""

    inputs: Inputs
    warehouse: str | None = None
    catalog_database: str = "orderloom"
    topic: TopicConfig = TopicConfig()
    schedule: StreamSchedule = StreamSchedule()
    database: DatabaseConfig | None = None

    @classmethod
    def for_folder(cls, folder: str) -> "Config":
        """Build a trial-run config that reads a Parquet input folder and drains its message log."""
        drain_schedule = StreamSchedule(drain=True)
        return cls(
            Inputs(folder), catalog_database="orderloom_trial", schedule=drain_schedule
        )

    @classmethod
    def load(cls, path: str) -> "Config":
        with open(path, "rb") as file:
            settings = tomllib.load(file)
        missing_keys = {"inputs", "warehouse"} - settings.keys()
        if missing_keys:
            raise ValueError(f"{path} lacks {' and '.join(sorted(missing_keys))}")
        sections = {
            "inputs": Inputs,
            "topic": TopicConfig,
            "schedule": StreamSchedule,
            "database": DatabaseConfig,
        }
        try:
            for name in sections.keys() & settings.keys():
                settings[name] = sections[name](**settings[name])
            return cls(**settings)
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error


# Every job accepts either a full config or the path to a folder of Parquet inputs.
Source = Config | str
