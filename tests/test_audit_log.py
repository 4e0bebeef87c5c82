"""Chat questions join the audit log once; spoken questions are marked."""

import datetime as dt
import os
import tempfile

from beatline.plans import audit_log
from tests.conftest import assert_same, data_dir


def test_questions_match_sql(spark):
    for scale in ("odd", "sf0.01"):
        base = data_dir(scale)
        assert_same(audit_log.append_audit_rows(spark, base), base, audit_log.APPEND_AUDIT_ROWS_SQL)
        assert_same(audit_log.mark_voice_questions(spark, base), base, audit_log.MARK_VOICE_QUESTIONS_SQL)
