"""The shop's data products, composed from the generic operators."""

from rowtide.plans.capture import ShopCapture

__all__ = ["ShopCapture"]
