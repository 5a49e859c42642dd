"""Load, register and alias prompts stored in two append-only tables."""

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from insightmill.functions.times import utc_now
from insightmill.operators.prompts import (
    URI_SCHEME,
    Prompt,
    prompt_versions,
    resolve_aliases,
)
from insightmill.operators.relational import create_literal_df
from insightmill.sources import Source, Warehouse, read_table
from insightmill.sources.schemas import conform_to_schema, get_schema_ddl

_URI_PATTERN = re.compile(
    rf"{re.escape(URI_SCHEME)}(?P<name>.*)(?:@(?P<alias>[^@]*)|/(?P<version>\d+))",
    re.DOTALL,
)


class UnresolvedPromptError(LookupError):
    """Raised when a prompt URI is malformed or refers to an unknown alias or version."""


class PromptRegistry:
    """A prompt registry backed by the `prompt_log` and `alias_log` tables.

    The logs in `source` are never modified. The first write copies a log to `output`, and that
    copy becomes the source of truth for every job using the same warehouse. Without a `source`,
    the registry starts empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | None = None,
        output: Warehouse | None = None,
    ):
        self._spark = spark
        self._source = source
        self._output = output
        self._logs: dict[str, DataFrame] = {}

    @property
    def prompt_log(self) -> DataFrame:
        return self._log("prompt_log")

    @property
    def alias_log(self) -> DataFrame:
        return self._log("alias_log")

    def versions(self, name: str | None = None) -> DataFrame:
        """Return the numbered prompt versions, optionally filtered by prompt name."""
        versions_df = prompt_versions(self.prompt_log)
        return (
            versions_df
            if name is None
            else versions_df.filter(F.col("prompt_name") == name)
        )

    def aliases(self) -> DataFrame:
        """Return every alias with its current version and template."""
        return resolve_aliases(self.prompt_log, self.alias_log)

    def behind_alias(self, alias: str) -> DataFrame:
        """Return the name, version and template of every prompt for which `alias` resolves."""
        resolved_df = self.aliases().filter(
            F.col("resolved") & (F.col("alias_name") == alias)
        )
        return resolved_df.select("prompt_name", "prompt_version", "template_text")

    def load(self, uri: str) -> Prompt:
        """Load a version-pinned prompt from `prompts:/name@alias` or `prompts:/name/version`."""
        uri_match = _URI_PATTERN.fullmatch(uri)
        if not uri_match:
            raise UnresolvedPromptError(f"{uri} is not a prompt uri")
        if uri_match["version"]:
            return self.load_version(uri_match["name"], int(uri_match["version"]))
        return self.load_alias(uri_match["name"], uri_match["alias"])

    def load_alias(self, name: str, alias: str) -> Prompt:
        """Load a prompt pinned to the version that `alias` currently points to."""
        uri = f"{URI_SCHEME}{name}@{alias}"
        matches_alias = (F.col("prompt_name") == name) & (F.col("alias_name") == alias)
        assignment = self.alias_log.filter(matches_alias).orderBy(F.desc("seq")).first()
        if assignment is None:
            raise UnresolvedPromptError(f"{uri} has never been assigned")
        version = assignment.prompt_version
        return Prompt(name, version, self._template(name, version, uri), alias)

    def load_version(self, name: str, version: int) -> Prompt:
        """Load a prompt by version number."""
        return Prompt(
            name,
            version,
            self._template(name, version, f"{URI_SCHEME}{name}/{version}"),
        )

    def register(
        self, name: str, template: str, commit_message: str | None = None
    ) -> Prompt:
        """Register a template as the next version of `name`."""
        message_col = F.lit(commit_message).cast("string")
        entry = {
            "prompt_name": name,
            "template_text": template,
            "commit_message": message_col,
        }
        self.register_all(create_literal_df(self._spark, [entry]))
        return Prompt(name, self.versions(name).count(), template)

    def register_all(self, templates_df: DataFrame) -> None:
        """Register (prompt_name, template_text, commit_message) rows as new versions."""
        self._append("prompt_log", templates_df.withColumn("registered_at", utc_now()))

    def set_alias(self, name: str, alias: str, version: int) -> None:
        """Assign an alias to an existing version."""
        self.load_version(name, version)
        entry = {"prompt_name": name, "alias_name": alias, "prompt_version": version}
        self.set_aliases(create_literal_df(self._spark, [entry]))

    def set_aliases(self, assignments_df: DataFrame) -> None:
        """Append (prompt_name, alias_name, prompt_version) rows as new alias assignments."""
        self._append("alias_log", assignments_df.withColumn("assigned_at", utc_now()))

    def _template(self, name: str, version: int, uri: str) -> str:
        history_df = self.prompt_log.filter(F.col("prompt_name") == name).orderBy("seq")
        version_row = history_df.offset(version - 1).first() if version >= 1 else None
        if version_row is None:
            raise UnresolvedPromptError(
                f"{uri} needs version {version}, which is not registered"
            )
        return version_row.template_text

    def _log(self, log_name: str) -> DataFrame:
        if log_name not in self._logs:
            if self._output is not None and self._output.table(log_name).exists():
                self._logs[log_name] = self._output.table(log_name).read()
            elif self._source is not None:
                self._logs[log_name] = read_table(self._spark, self._source, log_name)
            else:
                self._logs[log_name] = self._spark.createDataFrame(
                    [], get_schema_ddl(log_name)
                )
        return self._logs[log_name]

    def _append(self, log_name: str, entries_df: DataFrame) -> None:
        if self._output is None:
            raise ValueError("this registry is read-only: it has no output warehouse")
        table = self._output.table(log_name)
        table_exists = table.exists()
        existing_df = table.read() if table_exists else self._log(log_name)
        last_seq = existing_df.agg(F.zeroifnull(F.max("seq"))).scalar()
        # The unpartitioned window sorts only the few new entries in one task, never the full log.
        row_num = F.row_number().over(Window.orderBy(*entries_df.columns))
        sequenced_df = conform_to_schema(
            entries_df.withColumn("seq", last_seq + row_num), log_name
        )
        table.append(
            sequenced_df if table_exists else existing_df.unionByName(sequenced_df)
        )
        self._logs[log_name] = table.read()
