"""Monitor settings: thresholds, window spans and message texts."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

# Alert thresholds on the unrounded bounce rate; a rate must exceed them strictly.
RATE_7D_WARNING = 0.05
RATE_7D_CRITICAL = 0.075
RATE_ALL_WARNING = 0.04
RATE_ALL_CRITICAL = 0.06

# Trailing windows: seven days for the short-term rate, sixteen minutes for the
# "recent bounce" check (one fifteen-minute schedule slot plus a minute of slack).
SPAN_7D = timedelta(days=7)
SPAN_RECENT = timedelta(minutes=16)

# Number of latest bounces listed in a report.
RECENT_BOUNCES_K = 20

# Event names counted by the monitor (compared exactly, case and spaces matter).
SENT = "email.sent"
BOUNCE = "email.bounce"
DELIVERY = "email.delivery"
OPEN = "email.open"
CLICK = "email.click"
COMPLAINT = "email.complaint"
SUBSCRIBED = "contact.subscribed"
UNSUBSCRIBED = "contact.unsubscribed"

# An alert that stays the same is repeated after so long.
ALERT_COOLDOWN = timedelta(hours=24)

# Report and message texts.
REPORT_HEADING = "ACHTUNG: {label} Bounce-Rate Warnung/Critical"
SUBJECT = "{label} Alert: Bounce Rates Exceeded"
DIGEST_SUBJECT = "{label} Alerts of"
DEFAULT_LABEL = "Email"


@dataclass(frozen=True)
class MonitorConfig:
    """Overridable settings of one monitor evaluation."""

    rate_7d_warning: float = RATE_7D_WARNING
    rate_7d_critical: float = RATE_7D_CRITICAL
    rate_all_warning: float = RATE_ALL_WARNING
    rate_all_critical: float = RATE_ALL_CRITICAL
    span_7d: timedelta = SPAN_7D
    span_recent: timedelta = SPAN_RECENT
    recent_k: int = RECENT_BOUNCES_K
    label: str = DEFAULT_LABEL

    @property
    def heading(self) -> str:
        return REPORT_HEADING.format(label=self.label)

    @property
    def subject(self) -> str:
        return SUBJECT.format(label=self.label)

    @property
    def digest_subject(self) -> str:
        return DIGEST_SUBJECT.format(label=self.label)


DEFAULT = MonitorConfig()
