"""Parsing of web-server access lines in common and combined log format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One anchored pattern for the whole line:
#   host ident user [dd/Mon/yyyy:HH:MM:SS +hhmm] "METHOD endpoint[ PROTOCOL]" status size
# optionally followed by  "referrer" "agent"  (combined format).
# Hosts are any non-blank text (IPv4, IPv6, names, dotless); the offset may take
# either sign; the size is digits or '-'.
ACCESS_LOG_PATTERN = (
    r"\A(\S+) (\S+) (\S+) "
    r"\[(\d{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})\] "
    r'"(\S+) (\S+)(?: (\S+))?" (\d{3}) (\d+|-)'
    r'( "([^"]*)" "([^"]*)")?\z'
)
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

ACCESS_LOG_FIELDS = (
    "host",
    "ts",
    "method",
    "endpoint",
    "protocol",
    "status",
    "content_size",
    "referrer",
    "agent",
)

# Separator placed between the captured groups by a single regex rewrite.
_SEP = "\u0000"
_GROUPS = 12


def parse_access_log(df: DataFrame, col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse access lines into typed columns plus ``parsed``; works on tables and streams.

    The pattern is matched once to test the line and once to rewrite it into
    its groups joined by a separator, instead of once per field; the two
    steps are separate projections so every field reads the same rewrite.
    A line whose own text contains the separator falls back to one
    extraction per group.  Lines that do not match keep every field null and
    ``parsed`` false.  Columns named in ``keep`` are carried along.
    """
    line = F.col(col)
    template = _SEP.join(f"${i}" for i in range(1, _GROUPS + 1))
    staged = df.select(
        *[F.col(k) for k in keep],
        line.alias("_line"),
        line.rlike(ACCESS_LOG_PATTERN).alias("_matched"),
        F.split(F.regexp_replace(line, ACCESS_LOG_PATTERN, template), _SEP).alias("_parts"),
        F.split(line, " ", 6).alias("_head"),
    )
    parts = F.col("_parts")
    clean_split = F.size(parts) == _GROUPS

    def group(i: int) -> Column:
        return F.when(clean_split, F.get(parts, i - 1)).otherwise(
            F.regexp_extract(F.col("_line"), ACCESS_LOG_PATTERN, i)
        )

    # On a matching line host, ident and user hold no blanks, so the time
    # field always sits in the fourth and fifth blank-separated pieces:
    # "[dd/Mon/yyyy:HH:MM:SS" and "+hhmm]".  Reading it there keeps ``ts`` and
    # ``parsed`` cheap when a filter on them is pushed below this projection.
    head = F.col("_head")
    ts_text = F.concat(F.substring(F.get(head, 3), 2, 20), F.lit(" "), F.substring(F.get(head, 4), 1, 5))
    ts = F.try_to_timestamp(ts_text, F.lit(ACCESS_LOG_TIME_FORMAT))
    ok = F.col("_matched") & ts.isNotNull()
    combined = group(10) != ""
    size_text = group(9)
    fields = {
        "host": group(1),
        "ts": ts,
        "method": group(5),
        "endpoint": group(6),
        "protocol": F.when(group(7) != "", group(7)),
        "status": group(8).try_cast("int"),
        "content_size": F.when(size_text != "-", size_text.try_cast("bigint")),
        "referrer": F.when(combined, group(11)),
        "agent": F.when(combined, group(12)),
    }
    return staged.select(
        *[F.col(k) for k in keep],
        *[F.when(ok, expr).alias(name) for name, expr in fields.items()],
        F.coalesce(ok, F.lit(False)).alias("parsed"),
    )
