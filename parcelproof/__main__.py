from parcelproof.cli import main

raise SystemExit(main())
