"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowtide.plans import (
    audits,
    consumers,
    envelopes,
    keys,
    learning,
    publishing,
    tables,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (publishing, envelopes, tables, keys, audits, consumers, learning)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
