"""Onboarding funnel and cohort analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from stepwell.funnel import ONBOARDING, Funnel, Step
from stepwell.session import build_session
from stepwell.settings import Assumptions, Profile

__all__ = ["ONBOARDING", "Assumptions", "Funnel", "Profile", "Step", "build_session"]

# Pickle the few Python helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
