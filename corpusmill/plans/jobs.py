"""Index of every job by name, for command-line runs and tests."""

from __future__ import annotations

from corpusmill.plans import audio, catalog, curation, decoding, export, models, segments, streams

_MODULES = [curation, catalog, segments, decoding, audio, export, streams, models]

JOBS = {}
for _module in _MODULES:
    for _name in dir(_module):
        _fn = getattr(_module, _name)
        if callable(_fn) and getattr(_fn, "__module__", None) == _module.__name__ and not _name.startswith("_"):
            JOBS[_name] = _fn
