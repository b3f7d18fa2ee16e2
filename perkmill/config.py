"""Business codes and amounts of the reward programmes.

The defaults match the values written by the source systems. Frequently changing rates and limits
are stored in the ``lookup_entries`` table instead.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from enum import IntEnum


class RewardStatus(IntEnum):
    """Lifecycle status of a referral or grade reward, as stored in ``loyalty_status``."""

    CANCELLED = 0
    PAID = 1
    WAITING = 2
    PAYABLE = 3
    IN_PAYMENT = 4


@dataclass(frozen=True)
class CashbackCodes:
    """Partners, products and channels that the cashback rules treat specially."""

    capped_partner: str = "KAZH"
    daily_stop: Decimal = Decimal(1000)
    override_product: str = "OGPO"
    split_rate_product: str = "TOURS"
    limit_exempt_products: tuple[str, ...] = ("TOURS", "DRIVE")
    eco_a_channel: str = "ARAL_SAQTA"
    eco_a_counted_channels: tuple[str, ...] = ("ECO_CARD", "ARAL_SAQTA")
    eco_b_channel: str = "TIGER_CARD"
    app_channel: str = "SUPER_APP"
    retry_days: int = 7


@dataclass(frozen=True)
class GradeTariff:
    """Reward for a grade type, paid for an exact score or a minimum percentage of the maximum."""

    kind: str
    amount: int
    top_score: int | None = None
    min_percent: int | None = None


@dataclass(frozen=True)
class MarkRules:
    """Grade feed codes and the reward tariff for each grade type."""

    tariffs: tuple[GradeTariff, ...] = (
        GradeTariff("student_mark_formatted_score", 100, top_score=10),
        GradeTariff("student_mark_sor", 200, min_percent=85),
        GradeTariff("student_mark_soch", 200, min_percent=85),
        GradeTariff("attestation_quarter", 300, top_score=5),
        GradeTariff("final_score", 300, top_score=5),
    )
    entity_types: tuple[str, ...] = ("attestation", "student_mark", "final_score")
    not_graded: tuple[str, ...] = (
        "unattestated",
        "exemption",
        "notstudy",
        "not_certified",
    )


@dataclass(frozen=True)
class ReferralCodes:
    """Codes for the partner referral programme, the bank's own programme and payouts."""

    partner_programme: str = "arbuz_remote"
    partner_reward: Decimal = Decimal(2000)
    agent_event: str = "arbuz_agent_cashback"
    referred_event: str = "arbuz_first_cashback"
    partner_origin: str = "ARBUZ"
    own_origin: str = "REFERRAL"
    invitation_type: str = "friends_invitation"
    activation_type: str = "friend_etn_activation"
    settled_rrn: str = "REFERRAL"
    settled_status: str = "11"


@dataclass(frozen=True)
class GeoSettings:
    """Geohash precision of weather cells, and the fallback location.

    With ``folder_length``, enriched venues are partitioned by a geohash prefix of that length,
    which produces fewer, larger files than one partition per cell. Setting ``csv_line_breaks``
    explicitly skips the scan of an export's large files that detects multiline fields.
    """

    cell_length: int = 4
    folder_length: int | None = None
    csv_line_breaks: bool | None = None
    default_latitude: float = 40.7306
    default_longitude: float = -73.9352


CASHBACK = CashbackCodes()
MARKS = MarkRules()
REFERRALS = ReferralCodes()
GEO = GeoSettings()
