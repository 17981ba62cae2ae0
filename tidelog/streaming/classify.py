"""Per-row state of the streaming change classifier.

Shipped to Python workers by value (numpy and pandas only). A row's state is
whether it is live and its latest live image; each micro-batch's versions of the
row are classified in change order against that state. A version older than the
state is flagged and leaves the state alone: what preceded it is no longer known.
"""

from __future__ import annotations

CLASSIFY_STATE = "live boolean, image string, last_ts bigint, last_id bigint"
CLASSIFY_OUT = ("id bigint, row_key bigint, operation string, before_data string, after_data string, "
                "out_of_order boolean")


def classify_versions(live: bool, image, tomb, after):
    """Vectorised classification of one row's new versions (already in change
    order) against its state: INSERT, UPDATE, DELETE or "" (a tombstone on a row
    that is not live, dropped), the before images, and the state after the last
    version."""
    import numpy as np

    tomb = np.asarray(tomb, dtype=bool)
    n = len(tomb)
    prev_tomb = np.concatenate([[not live], tomb[:-1]]) if n else tomb
    prev_after = [image] + list(after[:-1]) if n else []
    prev_live = ~prev_tomb
    ops = np.where(~tomb & prev_live, "UPDATE", np.where(~tomb, "INSERT", np.where(prev_live, "DELETE", "")))
    before = [p if pl else None for p, pl in zip(prev_after, prev_live)]
    new_live = bool(~tomb[-1]) if n else live
    new_image = (after[-1] if new_live else None) if n else image
    return ops, before, new_live, new_image


def classifier():
    """The per-row state function for ``applyInPandasWithState``."""

    def update(key, frames, state):
        import pandas as pd

        df = pd.concat(list(frames), ignore_index=True)
        df = df.sort_values(["ts", "id"], kind="stable")
        live, image, last_ts, last_id = state.get if state.exists else (False, None, None, None)
        late = pd.Series([last_ts is not None and (t, i) < (last_ts, last_id) for t, i in zip(df["ts"], df["id"])], dtype=bool)
        new, old = df[~late], df[late]
        ops, before, new_live, new_image = classify_versions(live, image, new["tomb"].to_numpy(), new["after_data"].tolist())
        if len(new):
            state.update((new_live, new_image, int(new["ts"].iloc[-1]), int(new["id"].iloc[-1])))
        both = pd.concat([new, old])
        out = pd.DataFrame({"id": both["id"].to_numpy(), "row_key": [key[0]] * len(both),
                            "operation": [*ops, *("DELETE" if t else "UPDATE" for t in old["tomb"])],
                            "before_data": [*before, *[None] * len(old)], "after_data": both["after_data"].tolist(),
                            "out_of_order": [False] * len(new) + [True] * len(old)})
        out.loc[out["operation"] == "DELETE", "after_data"] = None
        yield out[out["operation"] != ""]

    return update
