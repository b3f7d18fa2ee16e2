"""Test that the reward history view is visible across sessions and shows only completed merges."""

import uuid
from dataclasses import replace

import pytest

from perkmill.config import REFERRALS
from perkmill.referrals.history import build_reward_history
from perkmill.referrals.queries import SYNC_RUN_TIME
from perkmill.referrals.statements import RewardHistoryView
from perkmill.sources.folders import OwnedFolder
from perkmill.sources.inputs import read_input
from perkmill.sources.lookups import Lookups
from tests.support import Crash, assert_rows_equal, collect_tuples


def test_view_matches_history_before_during_and_after_merge(
    spark, dirty_folder, tmp_path, monkeypatch
):
    view_name = f"history_{uuid.uuid4().hex}"
    config = replace(REFERRALS, partner_origin="it's \\ odd")
    view = RewardHistoryView(spark, dirty_folder, str(tmp_path), view_name, config)
    view.publish()
    reader_session = spark.newSession()
    records_df = read_input(spark, dirty_folder, "referral_records")

    def build_expected_history():
        lookups = Lookups.read(spark, dirty_folder)
        return build_reward_history(records_df, view.rewards.read(), lookups, config)

    def assert_view_unchanged_then_crash(*_args):
        assert_rows_equal(reader_session.table(view_name), pre_merge_rows)
        raise Crash

    pre_merge_rows = collect_tuples(build_expected_history())
    with monkeypatch.context() as patch, pytest.raises(Crash):
        patch.setattr(OwnedFolder, "move_to", assert_view_unchanged_then_crash)
        view.merge(SYNC_RUN_TIME)
    assert view.rewards.load_names() == ["opening"]

    view.merge(SYNC_RUN_TIME)
    assert (
        collect_tuples(reader_session.table(view_name))
        == collect_tuples(build_expected_history())
        != pre_merge_rows
    )
    assert reader_session.table(view_name).dtypes == build_expected_history().dtypes
    assert not reader_session.catalog.getTable(view_name).isTemporary
