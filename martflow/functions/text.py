"""Text cleanup that matches how the log producers delimit records.

Trimming only ever looks at the ends of a line: ``btrim``/``rtrim`` with an
explicit character set stop at the first character outside it, so a long
stack trace costs no more than a short line. The one regular expression runs
on the 14-character prefix only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with code point 0-32: what Java's String.trim removes.
CONTROL = "".join(chr(i) for i in range(33))
# A server-time prefix: exactly 13 ASCII digits and a pipe.
ENVELOPE_PREFIX = r"^[0-9]{13}\|$"


def strip_control(c: Column) -> Column:
    """Trim characters with code point <= 32 from both ends."""
    return F.btrim(c, F.lit(CONTROL))


def strip_trailing_pipes(c: Column) -> Column:
    return F.rtrim(c, F.lit("|"))


def is_envelope_line(line: Column) -> Column:
    """True when the line starts with a 13-digit server time and a pipe."""
    return F.coalesce(F.substring(line, 1, 14).rlike(ENVELOPE_PREFIX), F.lit(False))


def is_braced(c: Column) -> Column:
    return c.startswith("{") & c.endswith("}")
