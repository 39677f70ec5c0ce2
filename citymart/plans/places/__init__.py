"""Reports that locate listings and companies by city name, zip code and coordinates."""
