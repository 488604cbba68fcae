"""Settings that the quality model treats as business rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ModelConfig:
    """Constants of the reporting model, kept in one frozen place.

    company_id          the company every report is scoped to
    excluded_segment    quote-line segment naming customer-supplied material
    structural_prefix   work-order numbers starting with it are structural
    won_stage           quote stage meaning the quote was won
    current_status      quote status of the current version
    active_billing      billing-order status of an active order
    cutover             NCs opened before it are scored with PFMEA, later with GUT
    pfmea_bands         inclusive upper bounds of the PFMEA risk bands
    gut_bands           inclusive upper bounds of the GUT risk bands
    """

    company_id: int = 1
    excluded_segment: str = "MATERIAL DE CLIENTE"
    structural_prefix: str = "e"
    won_stage: str = "GANHOU"
    current_status: int = 1
    active_billing: int = 1
    cutover: dt.date = dt.date(2023, 6, 1)
    # Risk bands: (label, inclusive upper bound of the score product).
    pfmea_bands: tuple[tuple[str, int], ...] = (("Baixo", 100), ("Moderado", 500), ("Alto", 1000))
    gut_bands: tuple[tuple[str, int], ...] = (("Baixo", 50), ("Moderado", 100), ("Alto", 125))


DEFAULT = ModelConfig()
