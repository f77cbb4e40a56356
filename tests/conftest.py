import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    from ledgerline.session import local_session
    s = local_session(cores=4, shuffle_partitions=8, app_name="ledgerline-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()
