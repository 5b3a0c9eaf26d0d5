-- Headquarters countries whose quotes are distorted.
SELECT unnest(['ZWE', 'BRA', 'VEN', 'ARG']) AS loc
