"""Role-scoped access to the lake.

A policy names, for each layer, the roles allowed to read it, and optionally a
restricted projection for a (layer, role) pair. Roles count only when they equal a
policy role exactly. These checks shape what a job serves; they are not a security
boundary for anyone who can read the files directly.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layerlens.presets import LAYER_ROLES, LAYERS, RESTRICTED_VIEWS


class LayerAccessDenied(PermissionError):
    """Raised before any read when a user's role does not allow a layer."""


def valid_roles(policy: Mapping[str, Sequence[str]] = LAYER_ROLES) -> list[str]:
    return sorted({r for roles in policy.values() for r in roles})


def grants_with_role(grants: DataFrame, policy: Mapping[str, Sequence[str]] = LAYER_ROLES) -> DataFrame:
    """(user_name, role) with role NULL unless it is exactly one of the policy's roles."""
    role = F.when(F.col("role").isin(valid_roles(policy)), F.col("role"))
    return grants.select("user_name", role.alias("role"))


def access_matrix(grants: DataFrame, layers: Sequence[str] = LAYERS,
                  policy: Mapping[str, Sequence[str]] = LAYER_ROLES,
                  restricted: Mapping[tuple[str, str], Sequence[str]] = RESTRICTED_VIEWS) -> DataFrame:
    """One row per user and layer: the valid role, whether it may read, and its scope."""
    users = grants_with_role(grants, policy).withColumn("layer", F.explode(F.array(*[F.lit(x) for x in layers])))
    allowed = None
    for layer in layers:
        cond = (F.col("layer") == layer) & F.col("role").isin(list(policy.get(layer, ())))
        allowed = cond if allowed is None else (allowed | cond)
    allowed = F.coalesce(allowed, F.lit(False))
    scope = F.when(allowed, F.lit("all"))
    for (layer, role) in restricted:
        scope = F.when(allowed & (F.col("layer") == layer) & (F.col("role") == role), F.lit("restricted")).otherwise(scope)
    return users.select("user_name", "layer", "role", allowed.alias("allowed"), scope.alias("scope"))


def role_of(grants: DataFrame, user: str, policy: Mapping[str, Sequence[str]] = LAYER_ROLES) -> str | None:
    """The user's valid role, or None for an unlisted user or an unrecognized role.

    The grants table holds one row per user, so this reads at most a few rows.
    """
    rows = grants_with_role(grants, policy).where(F.col("user_name") == user).select("role").limit(2).collect()
    roles = {r["role"] for r in rows}
    if len(roles) != 1:
        return None
    return roles.pop()


def check_access(grants: DataFrame, user: str, layer: str,
                 policy: Mapping[str, Sequence[str]] = LAYER_ROLES) -> str:
    """Return the user's role if it allows ``layer``; raise LayerAccessDenied otherwise."""
    role = role_of(grants, user, policy)
    if role is None or role not in policy.get(layer, ()):
        raise LayerAccessDenied(f"user {user!r} may not read layer {layer!r}")
    return role


def scoped_read(grants: DataFrame, user: str, layer: str, load: Callable[[], DataFrame],
                n: int | None = 5, policy: Mapping[str, Sequence[str]] = LAYER_ROLES,
                restricted: Mapping[tuple[str, str], Sequence[str]] = RESTRICTED_VIEWS) -> DataFrame:
    """Serve ``layer`` to ``user``: check the role first, then load, project and limit.

    ``load`` is called only after the check passes, so a denied user causes no read.
    With ``n`` set, the first ``n`` rows in (image_id, remaining columns) order are
    returned, NULL last, which makes the preview repeatable.
    """
    role = check_access(grants, user, layer, policy)
    df = load()
    cols = restricted.get((layer, role))
    if cols:
        df = df.select(*cols)
    if n is not None:
        df = first_rows(df, n)
    return df


def first_rows(df: DataFrame, n: int = 5, first: str = "image_id") -> DataFrame:
    """The ``n`` smallest rows ordered by ``first`` then every other column, NULL last."""
    order = [first] + [c for c in df.columns if c != first] if first in df.columns else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
