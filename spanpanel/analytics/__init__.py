"""Reports, network metrics and models on raw bookings, clean stints and the panel."""
