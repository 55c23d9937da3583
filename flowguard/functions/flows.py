"""Column expressions for a flow's label, port, capture session and timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowguard.schema import ATTACK, BENIGN

# The only capture file known to have an incorrect session tag, and its correct session.
MISTAGGED_FILE = "thursday-workinghours-afternoon-infileteration.pcap_iscx.csv"
MISTAGGED_FILE_DAY = "Thursday-Afternoon"

# Destination ports of each service group; all other ports are 'Other'.
PORT_GROUPS = {"Web": (80, 443, 8080), "FTP": (21,), "SSH": (22,)}

# Web attack types, in the order they are matched against a label.
WEB_ATTACK_TYPES = ("Brute Force", "XSS", "SQL Injection")

# Capture sessions. A file belongs to the first one whose words all occur in its name.
CAPTURE_DAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday-Morning",
    "Thursday-Afternoon",
    "Friday-Morning",
    "Friday-Afternoon-PortScan",
    "Friday-Afternoon-DDoS",
)


def parse_capture_day(file_name: Column) -> Column:
    """Parse the capture session from a file name, defaulting to 'Unknown'."""
    matches = [
        F.when(file_name.rlike("(?i)" + day.replace("-", ".*")), day)
        for day in CAPTURE_DAYS
    ]
    return F.coalesce(*matches, F.lit("Unknown"))


def correct_source_day(source_day: Column, source_file: Column) -> Column:
    """Correct the session tag of the known mistagged file, leaving other tags unchanged."""
    return F.when(source_file == MISTAGGED_FILE, MISTAGGED_FILE_DAY).otherwise(
        source_day
    )


def needs_pm_correction(source_day: Column, recorded_at: Column) -> Column:
    """Check whether a 12-hour timestamp is from an afternoon session and outside the noon hour."""
    return F.coalesce(
        source_day.rlike("(?i)afternoon") & (F.hour(recorded_at) != 12), F.lit(False)
    )


def normalise_label(label: Column) -> Column:
    """Normalise dashes and case in web attack labels, leaving other labels unchanged."""
    matches = [
        F.when(label.rlike(f"(?is)^web attack.*{attack}"), f"Web Attack - {attack}")
        for attack in WEB_ATTACK_TYPES
    ]
    return F.coalesce(*matches, label)


def binary_label(label: Column) -> Column:
    """Return BENIGN for an exact match and ATTACK for any other label, including null."""
    return F.when(label == BENIGN, BENIGN).otherwise(ATTACK)


def port_group(port: Column) -> Column:
    """Map a numeric port to its service group. Unlisted and null ports map to 'Other'."""
    groups = [F.when(port.isin(*ports), group) for group, ports in PORT_GROUPS.items()]
    return F.coalesce(*groups, F.lit("Other"))


def is_labelled() -> Column:
    """Check that both label columns are non-blank, as required for training and testing."""
    non_blank_pattern = r"[^ \t\r\n]"
    return F.col("label").rlike(non_blank_pattern) & F.col("binary_label").rlike(
        non_blank_pattern
    )
