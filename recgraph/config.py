"""Study configuration: date range, audience window, anchor channel and video site."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

LEFT = "LEFT"
RIGHT = "RIGHT"

WINDOW_END = "window_end"
REPORT_DATE = "report_date"
ALIGNMENTS = (WINDOW_END, REPORT_DATE)


@dataclass(frozen=True)
class Period:
    """An inclusive range of calendar dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"start {self.first} is after end {self.last}")

    @property
    def length(self) -> int:
        return (self.last - self.first).days + 1

    def days(self) -> list[date]:
        return [self.first + timedelta(days=offset) for offset in range(self.length)]

    def shift(self, days: int) -> Period:
        return Period(
            self.first + timedelta(days=days), self.last + timedelta(days=days)
        )

    def extend_back(self, days: int) -> Period:
        return Period(self.first - timedelta(days=days), self.last)

    def whole_months(self) -> Period:
        """Return this period expanded to calendar month boundaries."""
        next_month = (self.last.replace(day=1) + timedelta(days=31)).replace(day=1)
        return Period(self.first.replace(day=1), next_month - timedelta(days=1))

    def split(self, max_days: int) -> list[Period]:
        """Split this period into consecutive periods of at most ``max_days`` days."""
        end_offset = timedelta(days=max_days - 1)
        return [
            Period(start, min(start + end_offset, self.last))
            for start in self.days()[::max_days]
        ]

    def without(self, days: Container[date]) -> list[Period]:
        """Return the contiguous periods that remain after excluding ``days``."""
        runs = (
            list(run)
            for excluded, run in groupby(self.days(), days.__contains__)
            if not excluded
        )
        return [Period(run[0], run[-1]) for run in runs]


@dataclass(frozen=True)
class Study:
    """Configuration for the export date range, audience windows and channel labels.

    Attributes:
        start, end: the inclusive date range of recommendations.
        window_days: a user belongs to a channel's audience for this many days after sharing it.
        offset_days: audiences are computed for windows that end this many days after each date.
        align: how recommendations are matched to windows when an offset is set. ``"window_end"``
            uses the window ending on the recommendation date, or none if the offset puts that date
            out of range. ``"report_date"`` uses the window ending ``offset_days`` later.
        anchor: the channel against which all others are classified.
        leanings: maps each relationship with the anchor to a label.
        host, video_parameter: the URL host and query parameter that identify a video.
    """

    start: date = date(2019, 10, 20)
    end: date = date(2020, 2, 20)
    window_days: int = 60
    offset_days: int = 0
    align: str = WINDOW_END
    anchor: str = "CHq7Anchor4mT9xKe2LwZb5r"
    leanings: tuple[tuple[str, str], ...] = (
        ("IDENTITY", RIGHT),
        ("KINSHIP", RIGHT),
        ("OPPOSITION", LEFT),
    )
    host: str = "www.video.example"
    video_parameter: str = "v"

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"start {self.start} is after end {self.end}")
        if self.window_days < 1:
            raise ValueError(f"window_days must be at least 1, not {self.window_days}")
        if self.align not in ALIGNMENTS:
            raise ValueError(f"align must be one of {ALIGNMENTS}, not {self.align!r}")

    @property
    def period(self) -> Period:
        """The date range of exported recommendations."""
        return Period(self.start, self.end)

    @property
    def window_ends(self) -> Period:
        """The range of audience window end dates."""
        return self.period.shift(self.offset_days)

    @property
    def share_period(self) -> Period:
        """The range of share dates covered by at least one audience window."""
        return self.window_ends.extend_back(self.window_days - 1)

    @property
    def last_window(self) -> Period:
        """The date range of the final audience window."""
        window_end = self.window_ends.last
        return Period(window_end, window_end).extend_back(self.window_days - 1)

    @property
    def audience_lead(self) -> int:
        """The number of days from a recommendation to the end of its audience window."""
        return self.offset_days if self.align == REPORT_DATE else 0

    @property
    def audience_period(self) -> Period:
        """The range of recommendation dates that have a matching audience window."""
        return self.window_ends.shift(-self.audience_lead)


STUDY = Study()
