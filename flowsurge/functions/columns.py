"""Column expressions shared by every job.

All time arithmetic is done on epoch seconds, so results are the same in any
Spark session time zone: buckets, days, slots and names are always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flow records are sampled 1 in 10,000 and rolled up into 300-second buckets,
# 288 to a day.
SAMPLING_RATE = 10_000
BUCKET_SECONDS = 300
SECONDS_PER_DAY = 86_400
SLOTS_PER_DAY = SECONDS_PER_DAY // BUCKET_SECONDS

# bytes x scale x 8 bits x 10,000 / 1e9 gives gigabits; dividing that by the
# 300-second bucket gives gigabits per second.
BYTES_PER_GIGABIT = 1e9 / 8 / SAMPLING_RATE  # 12,500
BYTES_PER_GBPS = BYTES_PER_GIGABIT * BUCKET_SECONDS  # 3,750,000

# Floats are compared with thresholds after rounding to this many decimals, so
# that summation order never decides an exact tie.
THRESHOLD_DECIMALS = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, floored."""
    return F.unix_seconds(_col(ts))


def time_bucket(ts: str | Column) -> Column:
    """Floor a timestamp to its 300-second bucket since the epoch."""
    s = epoch_seconds(ts)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(BUCKET_SECONDS)))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    days = F.floor(epoch_seconds(ts) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def seconds_of_day(ts: str | Column) -> Column:
    """Seconds since UTC midnight, 0 to 86,399."""
    return F.pmod(epoch_seconds(ts), F.lit(SECONDS_PER_DAY))


def slot_of_day(ts: str | Column) -> Column:
    """Index of the five-minute slot in the UTC day, 0 to 287: 12 x hour + minute div 5."""
    return (seconds_of_day(ts) / BUCKET_SECONDS).cast("int")


def time_of_day_text(ts: str | Column) -> Column:
    """UTC time of day as 'HH:mm:ss'."""
    s = seconds_of_day(ts)
    return F.format_string(
        "%02d:%02d:%02d",
        (s / 3600).cast("int"),
        (F.pmod(s, F.lit(3600)) / 60).cast("int"),
        F.pmod(s, F.lit(60)).cast("int"),
    )


def slot_of_time_text(hhmmss: str | Column) -> Column:
    """Slot of an 'HH:mm:ss' text: 12 x hour + minute div 5."""
    c = _col(hhmmss)
    hour = F.substring(c, 1, 2).cast("int")
    minute = F.substring(c, 4, 2).cast("int")
    return hour * 12 + (minute / 5).cast("int")


def day_start(d: str | Column) -> Column:
    """UTC midnight at the start of a date."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY)


def bytes_to_gbps(in_bytes: str | Column, scale: str | Column) -> Column:
    """Sampled bytes in one bucket to whole-network gigabits per second."""
    return _col(in_bytes) * _col(scale) / F.lit(BYTES_PER_GBPS)


def bytes_to_gigabits(in_bytes: str | Column, scale: str | Column) -> Column:
    """Sampled bytes to whole-network gigabits."""
    return _col(in_bytes) * _col(scale) / F.lit(BYTES_PER_GIGABIT)


def source_address(ipv4: str | Column = "ipv4_src_addr", ipv6: str | Column = "ipv6_src_addr") -> Column:
    """The IPv4 source when the IPv6 column is exactly '::', otherwise the IPv6 text."""
    return F.when(_col(ipv6) == F.lit("::"), _col(ipv4)).otherwise(_col(ipv6))


def is_dotted(ip: str | Column) -> Column:
    """True for addresses written with dots (IPv4 and dotted IPv4-mapped IPv6)."""
    return _col(ip).contains(".")


def classify_asn(analyse: str | Column = "analyse", is_pl2020: str | Column = "is_pl2020") -> Column:
    """Watched networks (class 1) that left the 2020 list become class 2; NULL flags change nothing."""
    return F.when(
        (_col(is_pl2020) == F.lit(False)) & (_col(analyse) == F.lit(1)), F.lit(2)
    ).otherwise(_col(analyse))


def vpn_flag(flag: str | Column = "is_vpn_datacenter") -> Column:
    """A definite VPN flag: NULL or missing reads as false."""
    return F.coalesce(_col(flag), F.lit(False))


def above(value: str | Column, threshold: float) -> Column:
    """Strict threshold test after rounding to THRESHOLD_DECIMALS places."""
    return F.round(_col(value), THRESHOLD_DECIMALS) > F.lit(threshold)


def minutes(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(n))


def kickoff_key(ko: str | Column) -> Column:
    """Compact UTC kick-off label 'yyyyMMdd_HHmm', used for file names."""
    d = utc_date(ko)
    s = seconds_of_day(ko)
    return F.format_string(
        "%04d%02d%02d_%02d%02d",
        F.year(d),
        F.month(d),
        F.dayofmonth(d),
        (s / 3600).cast("int"),
        (F.pmod(s, F.lit(3600)) / 60).cast("int"),
    )


def list_name(ko: str | Column) -> Column:
    """Address-list file name of a kick-off: ips_yyyyMMdd_HHmm_UTC.csv."""
    return F.concat(F.lit("ips_"), kickoff_key(ko), F.lit("_UTC.csv"))


# Accepted list file names: ips_YYYYMMDD_HHMM_<zone>.csv with zone UTC, Z or a
# signed four-digit offset.
LIST_NAME_PATTERN = r"^ips_([0-9]{8})_([0-9]{4})_(UTC|Z|[+-][0-9]{4})\.csv\z"


def kickoff_from_name(name: str | Column) -> Column:
    """UTC kick-off encoded in a list file name, or NULL when the name is unusable.

    The local time in the name is shifted by its offset; a missing zone, a
    name of another shape or an impossible date or time gives NULL.
    """
    c = _col(name)
    ok = c.rlike(LIST_NAME_PATTERN)
    day = F.regexp_extract(c, LIST_NAME_PATTERN, 1)
    hhmm = F.regexp_extract(c, LIST_NAME_PATTERN, 2)
    zone = F.regexp_extract(c, LIST_NAME_PATTERN, 3)
    offset = F.when(zone.isin("UTC", "Z"), F.lit("+0000")).otherwise(zone)
    parsed = F.try_to_timestamp(F.concat(day, hhmm, offset), F.lit("yyyyMMddHHmmxx"))
    return F.when(ok, parsed)
