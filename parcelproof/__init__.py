"""Parcel freight audit on Spark: reconciles carrier invoices with warehouse scans and contracts."""

from parcelproof.audit.relations import Audit
from parcelproof.plans.results import Results
from parcelproof.quality.report import QualityReport
from parcelproof.session import get_session
from parcelproof.settings import Settings
from parcelproof.sources.inputs import Inputs

__all__ = ["Audit", "Inputs", "QualityReport", "Results", "Settings", "get_session"]
