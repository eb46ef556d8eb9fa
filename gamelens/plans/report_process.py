"""The daily report as a process: ``python -m gamelens.plans.report_process DATA_DIR``.

The exit status is 0 after a complete report and 1 after any failure, so that a
scheduler can tell.
"""

import sys

from gamelens.plans.jobs import run_daily_users_report
from gamelens.session import build_session

if __name__ == "__main__":
    if len(sys.argv) != 2:
        sys.exit("usage: python -m gamelens.plans.report_process DATA_DIR")
    sys.exit(run_daily_users_report(build_session("daily-users-report"), sys.argv[1]))
