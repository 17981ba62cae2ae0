"""State of the streaming live aggregate (numpy and pandas only; shipped to Python
workers by value).

Rows are dealt into a fixed number of parts by their key. A part's state holds the last
change in change order of each of its rows: (row key, time, log id, live, group, measure).
A micro-batch's changes are reduced to the last one of each row; where it is newer than the
state, the row emits +1 for the new version (if live) and -1 for the version it replaces
(if that was live). So the work of a micro-batch is done for many rows at a time.
"""

from __future__ import annotations

PARTS = 4096
COLUMNS = ["row_key", "ts", "id", "live", "grp", "measure"]
LIVE_STATE = ("row_key array<bigint>, ts array<bigint>, id array<bigint>, live array<boolean>, "
              "grp array<string>, measure array<string>")
DELTA_OUT = "grp string, measure string, w int"


def delta_updater():
    """The state function of a part for ``applyInPandasWithState``."""
    def update(key, frames, state):
        import numpy as np
        import pandas as pd

        frames = list(frames)
        n_new = sum(map(len, frames))
        stored = state.get if state.exists else [[]] * len(COLUMNS)
        kinds = ["int64", "int64", "int64", "bool", "object", "object"]
        columns = [np.concatenate([*(f[name].to_numpy(dtype=kind) for f in frames), np.array(list(old), dtype=kind)])
                   for name, kind, old in zip(COLUMNS, kinds, stored)]
        row_key, ts, log_id, live, grp, measure = columns
        order = np.lexsort((log_id, ts, row_key))  # of equal changes the stored one stays, since it comes last
        ordered = row_key[order]
        current = np.zeros(len(order), dtype=bool)
        current[order[np.append(ordered[1:] != ordered[:-1], True)[:len(order)]]] = True
        state.update(tuple(c[current].tolist() for c in columns))
        is_new = np.arange(len(order)) < n_new
        changed = live & (current == is_new)
        if changed.any():
            yield pd.DataFrame({"grp": grp[changed], "measure": measure[changed], "w": np.where(is_new[changed], 1, -1)})

    return update
