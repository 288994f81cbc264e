import pytest

from paychron.llm.runtime import ARROW_BATCH_SETTING


@pytest.fixture(autouse=True)
def small_arrow_batches(request):
    """Lower the Arrow batch size so that even small blocks and groups span multiple batches."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("settings")({ARROW_BATCH_SETTING: "4096"})
