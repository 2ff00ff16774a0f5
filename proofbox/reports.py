"""Registry of predefined queries that can be listed and run by name from the command line."""

import inspect
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from proofbox.analytics import queries as analytics
from proofbox.analytics import summaries
from proofbox.failures import queries as failures
from proofbox.learning import queries as learning
from proofbox.quality import queries as quality
from proofbox.repairs import queries as repairs
from proofbox.sources import queries as sources


@dataclass(frozen=True)
class Report:
    """A query that takes a session, a location and, optionally, dates and an output directory."""

    query: Callable[..., DataFrame]

    @property
    def date_types(self) -> dict[str, type[date]]:
        """The types of the query's date and datetime parameters, keyed by name."""
        hint_types = {date | None: date, datetime | None: datetime}
        hints = inspect.get_annotations(self.query)
        return {
            name: hint_types[hint] for name, hint in hints.items() if hint in hint_types
        }

    @property
    def description(self) -> str:
        """The query's docstring, followed by its date parameters."""
        date_params = [
            f"[{name}={type_.__name__.upper()}]"
            for name, type_ in self.date_types.items()
        ]
        return " ".join([self.query.__doc__, *date_params])

    def parse_dates(self, assignments: Iterable[str]) -> dict[str, date]:
        """Parse arguments like "as_of=2024-05-31". Raise ValueError for an invalid name or date."""
        date_types, dates = self.date_types, {}
        for assignment in assignments:
            name, _, value = assignment.partition("=")
            if name not in date_types:
                raise ValueError(f"{self.query.__name__} takes no date named {name!r}")
            dates[name] = date_types[name].fromisoformat(value)
        return dates

    def run(
        self,
        spark: SparkSession,
        location: str,
        dates: Mapping[str, date],
        output: str | None,
    ) -> DataFrame:
        """Run the query and return its result. Artifacts, such as a model, go to ``output``."""
        accepts_output = "output" in inspect.signature(self.query).parameters
        return self.query(
            spark, location, **dates, **({"output": output} if accepts_output else {})
        )


REPORTS = {
    name: Report(function)
    for module in (sources, quality, analytics, summaries, failures, repairs, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
