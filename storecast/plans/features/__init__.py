"""Model inputs as tables: calendars, seasonality, trend terms and forecast dates."""
