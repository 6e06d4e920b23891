import random

import pytest


@pytest.fixture
def pick():
    return random.Random(11)
