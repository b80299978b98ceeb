import pytest


@pytest.fixture
def rows_of():
    """Collect a frame as a list of plain dictionaries, in a stable order."""
    def collect(df):
        return sorted((r.asDict(recursive=True) for r in df.collect()), key=repr)
    return collect
