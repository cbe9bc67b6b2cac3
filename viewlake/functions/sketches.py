"""Mergeable distinct-user state.

A minute state stores users as a Theta sketch in a binary column. States from
separate loads merge with a union, and any coarser grain is estimated from the
merged state, never by adding counts. With ``lgNomEntries = 16`` a sketch is
exact up to 65,536 distinct users and has about 0.4% relative standard error
beyond that.

Theta sketches skip empty strings, so every user id is prefixed with a fixed
marker first; an empty id then counts as one user like any other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LG_NOM_ENTRIES = 16
_USER_PREFIX = "u:"


def user_item(user_id: Column | str) -> Column:
    """The value fed to the sketch for a user id (null stays null and is not counted)."""
    u = F.col(user_id) if isinstance(user_id, str) else user_id
    return F.concat(F.lit(_USER_PREFIX), u)


def user_state(user_id: Column | str, lg_nom_entries: int = LG_NOM_ENTRIES) -> Column:
    """Aggregate: a Theta sketch of the distinct user ids of a group."""
    return F.theta_sketch_agg(user_item(user_id), lg_nom_entries)


def merge_states(state: Column | str, lg_nom_entries: int = LG_NOM_ENTRIES) -> Column:
    """Aggregate: the union of stored user states."""
    s = F.col(state) if isinstance(state, str) else state
    return F.theta_union_agg(s, lg_nom_entries)


def estimate(state: Column | str) -> Column:
    """Distinct-user estimate of a state (exact in the sketch's exact range)."""
    s = F.col(state) if isinstance(state, str) else state
    return F.theta_sketch_estimate(s)
