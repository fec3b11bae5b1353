"""Registry of all queries by name, for the CLI and for callers that select a query at runtime."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lapforge.plans.archive import queries as archive
from lapforge.plans.feed import queries as feed
from lapforge.plans.models import queries as models
from lapforge.plans.results import queries as results
from lapforge.plans.timing import queries as timing
from lapforge.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (feed, results, timing, archive, models, streaming)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
