"""Find a ready-to-run job of the library by name."""

import importlib

JOB_MODULES = (
    "strata.plans.reports",
    "strata.plans.jobs",
    "strata.plans.monitoring",
    "strata.plans.history",
    "strata.plans.raw_files",
    "strata.plans.incremental",
    "strata.plans.maintenance",
    "strata.plans.event_sources",
)


def find_job(name: str):
    for module_name in JOB_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)
