"""Rewards, payouts and graph analytics for the partner and in-house referral programmes."""
