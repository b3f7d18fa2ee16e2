"""Registry of streaming jobs, keyed by CLI name."""

from __future__ import annotations

from perkmill.streaming.call_order import CallOrderStream
from perkmill.streaming.cashback import LedgerStream, UsageStream
from perkmill.streaming.job import StreamJob
from perkmill.streaming.marks import PageReceiptStream, PayoutStream, UniqueEventStream
from perkmill.streaming.referrals import RewardSyncStream, SettlementStream
from perkmill.streaming.traffic import PartnerHoursStream, SessionStream
from perkmill.streaming.weather import VenueWeatherStream

STREAM_JOBS: dict[str, type[StreamJob]] = {
    "call-order": CallOrderStream,
    "cashback-ledger": LedgerStream,
    "usage-totals": UsageStream,
    "partner-hours": PartnerHoursStream,
    "request-sessions": SessionStream,
    "marks-rewards": PayoutStream,
    "marks-receipts": PageReceiptStream,
    "marks-dedup": UniqueEventStream,
    "referral-sync": RewardSyncStream,
    "settlement-match": SettlementStream,
    "venue-weather": VenueWeatherStream,
}
