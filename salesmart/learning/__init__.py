"""Models trained on order headers: customer segmentation, late shipment prediction and demand forecasting."""
