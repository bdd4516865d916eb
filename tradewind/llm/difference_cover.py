"""A difference cover: a fifth of all places, chosen so that any two places can step to chosen ones together.

A place is in the cover if its remainder modulo ``PERIOD`` is in ``COVER``.  Every
difference modulo ``PERIOD`` occurs between two members of ``COVER``, so for any places
i and j there is a step k < ``PERIOD`` with both i + k and j + k in the cover.
"""

from __future__ import annotations

import numpy as np

PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)

IN_COVER = np.isin(np.arange(PERIOD), COVER)
# STEPS[i % PERIOD, j % PERIOD] is the smallest such k
STEPS = np.array([[next(k for k in range(PERIOD) if IN_COVER[(i + k) % PERIOD] and IN_COVER[(j + k) % PERIOD])
                   for j in range(PERIOD)] for i in range(PERIOD)])
