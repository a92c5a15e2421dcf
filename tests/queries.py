"""Find a job function by its query name in the plan and streaming modules."""

from buzzlens.plans import active, dashboard, insights, related, sentiment, store
from buzzlens.streaming import event_time, jobs, tracker

MODULES = [insights, store, dashboard, active, related, sentiment, jobs, tracker, event_time]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
