"""Column expressions that normalise URLs for blocklist and allowlist matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional scheme and user, the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[0-9A-Fa-f:.]++\]|[^\s/?#:@\[\]]++)(?::[0-9]*+)?(?=[/?#]|\s*+$)([^?#]*+)"
)
_IP_ADDRESS_PATTERN = r"^(\[.*|[0-9.]+)$"


def host_labels(url: Column) -> Column:
    """Return the lowercase host labels, top-level domain first; an IP address is a single label.

    An invalid URL gives an empty array.
    """
    host = F.lower(_extract_url_part(url, 1))
    labels = F.array_remove(F.reverse(F.split(host, r"\.")), "")
    return F.when(host.rlike(_IP_ADDRESS_PATTERN), F.array(host)).otherwise(labels)


def path_segments(url: Column, max_depth: int | None = None) -> Column:
    """Return the segments of the resolved URL path, optionally truncated to ``max_depth``.

    Empty segments, ``.``, the query and the fragment are ignored, and ``..`` moves up one level.
    """
    segments = F.array_remove(
        F.array_remove(F.split(F.rtrim(_extract_url_part(url, 2)), "/"), ""), "."
    )

    def resolve_segment(acc: Column, segment: Column) -> Column:
        level = F.greatest(
            acc["level"] + F.when(segment == "..", -1).otherwise(1), F.lit(0)
        )
        path = F.slice(
            F.array_append(acc["path"], segment), 1, F.least(level, F.lit(max_depth))
        )
        return F.struct(level.alias("level"), path.alias("path"))

    root = F.struct(F.lit(0), F.array()).cast("struct<level: int, path: array<string>>")
    return F.aggregate(segments, root, resolve_segment)["path"]


def scope_key(labels: Column, segments: Column) -> Column:
    """Build a string key from host labels and path segments."""
    return F.concat(F.array_join(labels, "."), F.lit("/"), F.array_join(segments, "/"))


def enclosing_scopes(labels: Column, segments: Column) -> Column:
    """Return the scope keys for every path prefix under the host and each of its parent domains."""

    def build_domain_scopes(label_count: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(segments)),
            lambda depth: scope_key(
                F.slice(labels, 1, label_count), F.slice(segments, 1, depth)
            ),
        )

    return F.flatten(
        F.transform(F.sequence(F.lit(1), F.size(labels)), build_domain_scopes)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    """Extract a URL part, percent-decoded if valid. Like browsers, treat backslashes as slashes."""
    raw = F.regexp_extract(
        F.translate(F.coalesce(url, F.lit("")), "\\", "/"), _URL_PATTERN, group
    )
    return F.coalesce(F.try_url_decode(F.replace(raw, F.lit("+"), F.lit("%2B"))), raw)
